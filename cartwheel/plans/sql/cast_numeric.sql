WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'
),
valid AS (
    SELECT DISTINCT ON (order_id) order_id, creation_time, product_ids
    FROM shop_orders
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM cancelled)
),
c AS (SELECT CAST(creation_time AS DATE) AS date, count(DISTINCT order_id) AS created FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1),
v AS (SELECT CAST(creation_time AS DATE) AS date, count(*) AS valid FROM valid GROUP BY 1)
SELECT c.date, CAST(c.created AS BIGINT) AS created, CAST(coalesce(v.valid, 0) AS BIGINT) AS valid,
       CASE WHEN (c.created) <> 0 THEN CAST(CAST(sign(CAST((coalesce(v.valid, 0)) * 100 AS HUGEINT)) * sign(CAST((c.created) * 100 AS HUGEINT)) * ((20000 * abs(CAST((coalesce(v.valid, 0)) * 100 AS HUGEINT)) + abs(CAST((c.created) * 100 AS HUGEINT))) // (2 * abs(CAST((c.created) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS valid_share
FROM c LEFT JOIN v USING (date) ORDER BY 1
