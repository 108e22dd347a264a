-- from: valid_purchases
WITH baskets AS (
    SELECT DISTINCT customer_id, CAST(purchase_time AS DATE) AS day, item_purchased AS item
    FROM valid_purchases WHERE item_purchased IS NOT NULL
), items AS (
    SELECT item, count(*) AS n FROM baskets GROUP BY item
), together AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS n
    FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.day = b.day AND a.item < b.item
    GROUP BY a.item, b.item
)
SELECT item_a, item_b, t.n AS baskets_both, a.n AS baskets_a, b.n AS baskets_b,
       t.n * (SELECT count(*) FROM (SELECT DISTINCT customer_id, day FROM baskets)) / (a.n * b.n) AS lift
FROM together t JOIN items a ON a.item = item_a JOIN items b ON b.item = item_b
