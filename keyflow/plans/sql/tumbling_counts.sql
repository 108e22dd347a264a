-- from: valid_trades
SELECT customer_id, symbol, make_timestamp(w) AS window_start,
       make_timestamp(w + 60000000) AS window_end, count(*) AS trade_count
FROM (SELECT *, (epoch_us(record_time) // 60000000) * 60000000 AS w FROM valid_trades) t
GROUP BY customer_id, symbol, w
