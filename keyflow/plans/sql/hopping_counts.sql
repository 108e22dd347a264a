-- from: valid_trades
SELECT customer_id, symbol, make_timestamp(w) AS window_start,
       make_timestamp(w + 60000000) AS window_end, count(*) AS trade_count
FROM (SELECT t.*, (epoch_us(record_time) // 10000000) * 10000000 - i.range * 10000000 AS w
      FROM valid_trades t, range(6) i) t
GROUP BY customer_id, symbol, w
