-- from: branch_purchases
SELECT partition, "offset", branch, customer_id, purchase_time, stream_time,
       (epoch_us(stream_time) - epoch_us(purchase_time)) // 1000 AS lateness_ms
FROM (
    SELECT *, max(purchase_time) OVER (ORDER BY record_time, partition, "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM branch_purchases
) s
WHERE epoch_us(stream_time) - epoch_us(purchase_time) > 1260000000
