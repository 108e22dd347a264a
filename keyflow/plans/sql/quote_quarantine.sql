-- from: decoded_quotes
SELECT partition, "offset", record_time, reason FROM decoded_quotes WHERE reason IS NOT NULL
