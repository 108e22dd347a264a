-- from: share_volume_changelog
WITH steps AS (
    SELECT *, lag(industry) OVER w AS old_industry, lag(shares) OVER w AS old_shares,
           row_number() OVER w AS n
    FROM share_volume_changelog WINDOW w AS (PARTITION BY symbol ORDER BY partition, "offset")
)
SELECT partition, "offset", -1 AS op, old_industry AS industry, symbol, old_shares AS shares
FROM steps WHERE n > 1 AND old_industry IS NOT NULL
UNION ALL
SELECT partition, "offset", 1 AS op, industry, symbol, shares FROM steps WHERE industry IS NOT NULL
