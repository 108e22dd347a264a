-- from: valid_purchases
SELECT customer_id, CAST(sum(CAST(trunc(price * quantity) AS BIGINT)) AS BIGINT) AS total_points,
       count(*) AS purchase_count, max(record_time) AS last_record_time
FROM valid_purchases GROUP BY customer_id
