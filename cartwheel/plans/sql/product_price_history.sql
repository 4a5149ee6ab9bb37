WITH units AS (
    SELECT product_id, date, count(*) AS units
    FROM (SELECT order_id, CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id
          FROM (SELECT DISTINCT * FROM shop_orders)
          WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL))
    GROUP BY ALL
), priced AS (
    SELECT u.*, (SELECT max(valid_from) FROM product_prices x
                 WHERE x.product_id = u.product_id AND x.valid_from <= u.date) AS valid_from
    FROM units u
), sold AS (
    SELECT product_id, valid_from, sum(units) AS units FROM priced GROUP BY ALL
), lines AS (
    SELECT DISTINCT product_id, valid_from, price FROM product_prices
    UNION ALL
    SELECT product_id, NULL, price FROM products
    WHERE product_id IN (SELECT product_id FROM sold WHERE valid_from IS NULL)
)
SELECT l.product_id, l.valid_from,
       (SELECT min(valid_from) - 1 FROM product_prices n
        WHERE n.product_id = l.product_id AND (l.valid_from IS NULL OR n.valid_from > l.valid_from))::DATE AS valid_to,
       l.price, coalesce(s.units, 0)::BIGINT AS units,
       (coalesce(s.units, 0) * l.price)::DECIMAL(38, 2) AS revenue,
       (coalesce(s.units, 0) * p.price)::DECIMAL(38, 2) AS catalog_revenue
FROM lines l
JOIN products p USING (product_id)
LEFT JOIN sold s ON s.product_id = l.product_id AND s.valid_from IS NOT DISTINCT FROM l.valid_from
