-- from: purchase_patterns
SELECT zip_code, item, CAST(date AS DATE) AS day, count(*) AS purchases,
       sum(amount) AS amount_sum, max(amount) AS amount_max
FROM purchase_patterns GROUP BY zip_code, item, CAST(date AS DATE)
