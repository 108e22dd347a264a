-- from: valid_trades
SELECT symbol, make_timestamp(w) AS window_start, make_timestamp(w + 60000000) AS window_end,
       count(*) AS trades, CAST(sum(CAST(shares AS BIGINT)) AS BIGINT) AS shares,
       sum(shares * price) AS notional,
       CASE WHEN sum(shares) <> 0 THEN sum(shares * price) / sum(shares) END AS vwap
FROM (SELECT *, (epoch_us(record_time) // 60000000) * 60000000 AS w
      FROM valid_trades WHERE symbol IS NOT NULL) t
GROUP BY symbol, w
