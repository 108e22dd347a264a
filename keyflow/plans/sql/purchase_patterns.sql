-- from: valid_purchases
SELECT partition, "offset", source_key, zip_code, item_purchased AS item,
       purchase_time AS date, price AS amount
FROM valid_purchases
