-- from: valid_purchases
SELECT partition, "offset", customer_id, price * quantity AS purchase_total,
       CAST(trunc(price * quantity) AS BIGINT) AS purchase_points,
       CAST(sum(CAST(trunc(price * quantity) AS BIGINT)) OVER (
           PARTITION BY customer_id ORDER BY record_time, partition, "offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_points
FROM valid_purchases
