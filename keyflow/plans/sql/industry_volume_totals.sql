-- from: share_volume
SELECT industry, count(*) AS symbols, CAST(sum(shares) AS BIGINT) AS shares
FROM share_volume WHERE industry IS NOT NULL GROUP BY industry
