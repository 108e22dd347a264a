-- from: decoded_trades
SELECT partition, "offset", record_time, reason FROM decoded_trades WHERE reason IS NOT NULL
