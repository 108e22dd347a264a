-- from: correlated_purchases
SELECT customer_id, count(*) AS pairs, sum(total_amount) AS total_amount,
       min(first_purchase_time) AS first_pair_time, max(first_purchase_time) AS last_pair_time
FROM correlated_purchases GROUP BY customer_id
