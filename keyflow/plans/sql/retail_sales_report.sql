-- from: valid_purchases
SELECT concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(department) = 0 THEN 'department' END,
                 CASE WHEN grouping(zip_code) = 0 THEN 'zip_code' END) AS grouped_by,
       day, department, zip_code, count(*) AS purchases, CAST(sum(quantity) AS BIGINT) AS units,
       sum(price * quantity) AS revenue, count(DISTINCT customer_id) AS customers
FROM (SELECT CAST(purchase_time AS DATE) AS day, lower(upper(department)) AS department, zip_code, quantity, price, customer_id
      FROM valid_purchases) sold
GROUP BY CUBE (day, department, zip_code)
