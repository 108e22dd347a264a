-- from: valid_trades
WITH flagged AS (
    SELECT *, CASE WHEN lag(record_time) OVER w IS NULL
                     OR epoch_us(record_time) - epoch_us(lag(record_time) OVER w) > 20000000
                   THEN 1 ELSE 0 END AS starts
    FROM valid_trades
    WINDOW w AS (PARTITION BY customer_id, symbol ORDER BY record_time, partition, "offset")
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY customer_id, symbol
              ORDER BY record_time, partition, "offset") AS session_no
    FROM flagged
)
SELECT customer_id, symbol, min(record_time) AS session_start, max(record_time) AS session_end,
       count(*) AS trade_count
FROM numbered GROUP BY customer_id, symbol, session_no
