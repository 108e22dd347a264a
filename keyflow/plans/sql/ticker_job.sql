-- from: valid_quotes
SELECT symbol, price, quote_time, record_time, partition, "offset" FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol
              ORDER BY record_time DESC, partition DESC, "offset" DESC) AS n
    FROM valid_quotes WHERE symbol IS NOT NULL
) q WHERE n = 1
