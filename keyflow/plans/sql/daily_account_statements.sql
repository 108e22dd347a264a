-- from: valid_trades, valid_quotes
WITH traded AS (
    SELECT customer_id, symbol, CAST(record_time AS DATE) AS day, shares
    FROM valid_trades WHERE customer_id IS NOT NULL AND symbol IS NOT NULL
), holdings AS (
    SELECT customer_id, symbol, d.day, sum(shares) AS shares
    FROM traded t JOIN (SELECT DISTINCT day FROM traded) d ON t.day <= d.day GROUP BY customer_id, symbol, d.day
), prices AS (
    SELECT h.symbol, h.day, arg_max(q.price, (q.quote_time, q.record_time, q.partition, q."offset")) AS price
    FROM (SELECT DISTINCT symbol, day FROM holdings) h
    JOIN valid_quotes q ON q.symbol = h.symbol AND q.quote_time < h.day + INTERVAL 1 DAY GROUP BY h.symbol, h.day
)
SELECT customer_id, h.day, count(*) FILTER (shares <> 0) AS holdings,
       count(*) FILTER (shares <> 0 AND price IS NULL) AS unpriced,
       coalesce(sum(CAST(shares AS DOUBLE) * price) FILTER (shares <> 0), 0) AS market_value
FROM holdings h LEFT JOIN prices p ON h.symbol = p.symbol AND h.day = p.day GROUP BY customer_id, h.day
