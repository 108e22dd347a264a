-- from: valid_trades, valid_quotes
SELECT t.partition, t."offset", t.customer_id, t.symbol, t.record_time, t.shares, t.price,
       q.partition AS quote_partition, q."offset" AS quote_offset, q.quote_time, q.price AS quote_price,
       (t.price - q.price) * t.shares AS slippage
FROM (SELECT * FROM valid_trades WHERE symbol IS NOT NULL) t
ASOF LEFT JOIN (SELECT * FROM valid_quotes WHERE quote_time IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY symbol, quote_time ORDER BY record_time DESC, partition DESC, "offset" DESC) = 1) q
  ON t.symbol = q.symbol AND t.record_time >= q.quote_time
