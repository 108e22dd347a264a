-- from: valid_trades
SELECT partition, "offset", customer_id, symbol, record_time, stream_time,
       (epoch_us(stream_time) - epoch_us(record_time)) // 1000 AS lateness_ms,
       epoch_us(stream_time) - epoch_us(record_time) > 60000000 AS beyond_window,
       epoch_us(stream_time) - epoch_us(record_time) > 900000000 AS beyond_session
FROM (
    SELECT *, max(record_time) OVER (PARTITION BY partition ORDER BY "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM valid_trades
) s WHERE record_time < stream_time
