WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'
),
valid AS (
    SELECT DISTINCT ON (order_id) order_id, creation_time, product_ids
    FROM shop_orders
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cancelled)
)
SELECT CAST(creation_time AS DATE) AS date, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM valid GROUP BY 1 ORDER BY 1
