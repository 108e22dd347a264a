-- from: decoded_purchases
SELECT partition, "offset", record_time, source_key, customer_id, first_name, last_name,
       credit_card_number, department, employee_id, item_purchased, quantity, price,
       purchase_time, zip_code
FROM decoded_purchases WHERE reason IS NULL
