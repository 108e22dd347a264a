-- from: valid_quotes
SELECT partition, "offset", symbol, price, quote_time,
       lag(price) OVER w AS previous_price, lag(quote_time) OVER w AS previous_quote_time,
       coalesce(quote_time < lag(quote_time) OVER w, false) AS out_of_order
FROM valid_quotes WHERE symbol IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY record_time, partition, "offset")
