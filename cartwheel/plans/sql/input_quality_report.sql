WITH orders AS (SELECT DISTINCT ON (order_id) order_id, product_ids FROM shop_orders WHERE order_id IS NOT NULL),
cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
created AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'create_order'),
delivered AS (SELECT DISTINCT order_id FROM courier_actions WHERE action = 'deliver_order')
SELECT 'shop_orders' AS table_name, 'repeated_rows' AS check_name, CAST((SELECT count(*) FROM shop_orders) - (SELECT count(DISTINCT order_id) FROM shop_orders) AS BIGINT) AS value
UNION ALL SELECT 'shop_orders', 'null_baskets', (SELECT count(*) FROM orders WHERE product_ids IS NULL)
UNION ALL SELECT 'shop_orders', 'empty_baskets', (SELECT count(*) FROM orders WHERE len(product_ids) = 0)
UNION ALL SELECT 'shop_orders', 'unknown_units', (SELECT count(*) FROM (SELECT unnest(product_ids) AS p FROM orders) WHERE p IS NULL OR p NOT IN (SELECT product_id FROM products))
UNION ALL SELECT 'user_actions', 'repeated_rows', (SELECT count(*) FROM user_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_actions))
UNION ALL SELECT 'user_actions', 'orders_missing', (SELECT count(*) FROM created WHERE order_id NOT IN (SELECT order_id FROM orders))
UNION ALL SELECT 'user_actions', 'cancel_without_create', (SELECT count(*) FROM cancelled WHERE order_id NOT IN (SELECT order_id FROM created))
UNION ALL SELECT 'courier_actions', 'repeated_rows', (SELECT count(*) FROM courier_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM courier_actions))
UNION ALL SELECT 'courier_actions', 'cancelled_but_delivered', (SELECT count(*) FROM delivered WHERE order_id IN (SELECT order_id FROM cancelled))
UNION ALL SELECT 'courier_actions', 'valid_not_delivered', (SELECT count(*) FROM orders WHERE order_id NOT IN (SELECT order_id FROM cancelled) AND order_id NOT IN (SELECT order_id FROM delivered))
UNION ALL SELECT 'products', 'shared_names', (SELECT count(*) FROM (SELECT name FROM products GROUP BY name HAVING count(DISTINCT product_id) >= 2))
UNION ALL SELECT 'reduced_vat_names', 'unmatched_names', (SELECT count(DISTINCT name) FROM reduced_vat_names WHERE name NOT IN (SELECT name FROM products))
