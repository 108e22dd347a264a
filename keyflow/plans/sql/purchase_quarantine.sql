-- from: decoded_purchases
SELECT partition, "offset", record_time, reason FROM decoded_purchases WHERE reason IS NOT NULL
