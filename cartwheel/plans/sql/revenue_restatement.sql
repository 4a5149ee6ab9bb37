WITH worth AS (
    SELECT order_id, CAST(creation_time AS DATE) AS date, sum(price) AS value
    FROM (SELECT order_id, creation_time, unnest(product_ids) AS product_id FROM (SELECT DISTINCT * FROM shop_orders))
    JOIN products USING (product_id)
    GROUP BY ALL
), lost AS (
    SELECT order_id, CAST(min(time) AS DATE) AS lost_on FROM user_actions WHERE action = 'cancel_order' GROUP BY order_id
), orders AS (
    SELECT date, value, greatest(lost_on, date) - date AS days_later, lost_on IS NOT NULL AS cancelled
    FROM worth LEFT JOIN lost USING (order_id)
), points AS (
    SELECT DISTINCT date, 0 AS days_later FROM orders
    UNION
    SELECT date, days_later FROM orders WHERE cancelled
)
SELECT p.date, p.days_later::BIGINT AS days_later,
       coalesce(sum(value) FILTER (cancelled AND o.days_later = p.days_later), 0)::DECIMAL(38, 2) AS withdrawn,
       coalesce(sum(value) FILTER (NOT cancelled OR o.days_later > p.days_later), 0)::DECIMAL(38, 2) AS revenue
FROM points p JOIN orders o USING (date)
GROUP BY ALL
