WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'
),
valid AS (
    SELECT DISTINCT ON (order_id) order_id, creation_time, product_ids
    FROM shop_orders
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cancelled)
),
units AS (
    SELECT order_id, CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id
    FROM valid
),
items AS (
    SELECT u.order_id, u.date, u.product_id, p.name, p.price
    FROM units u JOIN products p ON p.product_id = u.product_id
),
rated AS (
    SELECT i.*, CASE WHEN i.name IN (SELECT name FROM reduced_vat_names) THEN 1000 ELSE 2000 END AS r
    FROM items i
),
taxed AS (
    SELECT *, CAST(CAST(sign(price) * ((2 * abs(CAST(price * 100 AS BIGINT)) * r + 10000 + r) // (2 * (10000 + r))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) AS unit_tax
    FROM rated
)
SELECT date, CAST(sum(unit_tax) AS DECIMAL(38,2)) AS tax,
       CAST(coalesce(sum(unit_tax) FILTER (WHERE r = 1000), 0) AS DECIMAL(38,2)) AS reduced_tax
FROM taxed GROUP BY date ORDER BY date
