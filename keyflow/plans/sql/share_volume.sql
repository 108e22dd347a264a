-- from: valid_trades
SELECT symbol, arg_max_null(industry, partition * 1e15 + "offset") AS industry,
       CAST(sum(CAST(shares AS BIGINT)) AS BIGINT) AS shares, count(*) AS trades,
       arg_max(partition, partition * 1e15 + "offset") AS last_partition,
       max_by("offset", partition * 1e15 + "offset") AS last_offset
FROM valid_trades WHERE symbol IS NOT NULL GROUP BY symbol
