-- from: valid_trades
SELECT partition, "offset", symbol, industry,
       CAST(sum(CAST(shares AS BIGINT)) OVER (PARTITION BY symbol ORDER BY partition, "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS shares
FROM valid_trades WHERE symbol IS NOT NULL
