-- from: valid_purchases
SELECT partition, "offset", epoch_ms(purchase_time) AS time_key,
       unhex(lpad(hex(epoch_ms(purchase_time)), 16, '0')) AS time_key_bytes,
       customer_id, first_name, last_name, credit_card_number, department, employee_id,
       item_purchased, quantity, price, purchase_time, zip_code
FROM valid_purchases WHERE price > 5.0
