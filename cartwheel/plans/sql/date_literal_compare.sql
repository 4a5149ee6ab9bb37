WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'
),
valid AS (
    SELECT DISTINCT ON (order_id) order_id, creation_time, product_ids
    FROM shop_orders
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cancelled)
)
SELECT CAST(count(*) FILTER (WHERE CAST(creation_time AS DATE) < DATE '2022-09-01') AS BIGINT) AS before,
       CAST(count(*) FILTER (WHERE CAST(creation_time AS DATE) >= DATE '2022-09-01') AS BIGINT) AS "from"
FROM valid
