-- from: valid_quotes
SELECT symbol, make_timestamp(w) AS window_start, make_timestamp(w + 60000000) AS window_end,
       arg_min(price, (quote_time, record_time, partition, "offset")) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (quote_time, record_time, partition, "offset")) AS close,
       count(*) AS quotes
FROM (SELECT *, (epoch_us(quote_time) // 60000000) * 60000000 AS w FROM valid_quotes
      WHERE symbol IS NOT NULL AND quote_time IS NOT NULL) q
GROUP BY symbol, w
