-- from: decoded_trades
SELECT partition, "offset", record_time, customer_id, symbol, industry, trade_time, shares, price
FROM decoded_trades WHERE reason IS NULL
