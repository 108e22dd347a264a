-- from: decoded_quotes
SELECT partition, "offset", record_time, symbol, quote_time, price
FROM decoded_quotes WHERE reason IS NULL
