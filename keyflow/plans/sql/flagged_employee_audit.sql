-- from: valid_purchases
SELECT partition, "offset", record_time, customer_id, first_name, last_name, credit_card_number,
       department, employee_id, item_purchased, quantity, price, purchase_time, zip_code
FROM valid_purchases WHERE employee_id = '123456'
