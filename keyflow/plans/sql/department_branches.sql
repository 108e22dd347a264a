-- from: branch_purchases
SELECT branch, partition, "offset", customer_id, first_name, last_name, credit_card_number,
       department, employee_id, item_purchased, quantity, price, purchase_time, zip_code
FROM branch_purchases
