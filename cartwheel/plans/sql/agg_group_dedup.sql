WITH r AS (SELECT CAST(creation_time AS DATE) AS date, count(*) AS n FROM shop_orders GROUP BY 1),
d AS (SELECT CAST(creation_time AS DATE) AS date, count(*) AS n FROM (SELECT DISTINCT order_id, creation_time, product_ids FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY 1)
SELECT r.date, CAST(r.n AS BIGINT) AS rows, CAST(d.n AS BIGINT) AS orders FROM r JOIN d USING (date) ORDER BY 1
