-- from: branch_purchases
SELECT c.customer_id, c.partition AS left_partition, c."offset" AS left_offset,
       e.partition AS right_partition, e."offset" AS right_offset,
       [c.item_purchased, e.item_purchased] AS items_purchased,
       c.price * c.quantity + e.price * e.quantity AS total_amount,
       c.purchase_time AS first_purchase_time, e.purchase_time AS second_purchase_time
FROM branch_purchases c JOIN branch_purchases e
  ON c.customer_id = e.customer_id AND c.branch = 'coffee' AND e.branch = 'electronics'
 AND abs(epoch_us(e.purchase_time) - epoch_us(c.purchase_time)) <= 1200000000
