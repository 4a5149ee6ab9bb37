WITH f AS (SELECT order_id, min(time) AS d FROM courier_actions WHERE action = 'deliver_order' GROUP BY order_id)
SELECT o.order_id, CAST(CAST(f.d AS DATE) - CAST(o.creation_time AS DATE) AS BIGINT) AS days
FROM (SELECT DISTINCT order_id, creation_time FROM shop_orders WHERE order_id IS NOT NULL) o JOIN f USING (order_id)
