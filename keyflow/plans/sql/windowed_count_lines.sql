-- from: tumbling_count_updates, hopping_count_updates
SELECT window_type, partition, "offset", window_start,
       '[transaction-counts (' || window_type || ' window)]: [StockTransactionKey(customerId='
       || coalesce(customer_id, 'null') || ', symbol=' || coalesce(symbol, 'null') || ')@'
       || CAST(epoch_ms(window_start) AS VARCHAR) || '/' || CAST(epoch_ms(window_end) AS VARCHAR)
       || '], ' || CAST(trade_count AS VARCHAR) AS line
FROM (SELECT 'tumbling' AS window_type, * FROM tumbling_count_updates
      UNION ALL SELECT 'hopping' AS window_type, * FROM hopping_count_updates) u
