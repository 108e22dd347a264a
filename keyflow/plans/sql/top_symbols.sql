-- from: share_volume
SELECT industry, CAST(rank AS INTEGER) AS rank, symbol, shares FROM (
    SELECT *, row_number() OVER (PARTITION BY industry
              ORDER BY shares DESC, last_partition, last_offset) AS rank
    FROM share_volume WHERE industry IS NOT NULL
) r WHERE rank <= 5
