-- from: valid_trades
SELECT partition, "offset", customer_id, symbol, make_timestamp(w) AS window_start,
       make_timestamp(w + 60000000) AS window_end,
       count(*) OVER (PARTITION BY customer_id, symbol, w ORDER BY partition, "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trade_count
FROM (SELECT t.*, (epoch_us(record_time) // 10000000) * 10000000 - i.range * 10000000 AS w
      FROM valid_trades t, range(6) i) t
