WITH units AS (
    SELECT product_id, CAST(creation_time AS DATE) AS date
    FROM (SELECT creation_time, unnest(product_ids) AS product_id
          FROM (SELECT DISTINCT * FROM shop_orders)
          WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL))
    WHERE product_id IN (SELECT product_id FROM products)
), changes AS (
    SELECT product_id, valid_from, price AS new_price,
           lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price
    FROM (SELECT DISTINCT * FROM product_prices)
    WHERE product_id IN (SELECT product_id FROM products)
), own AS (
    SELECT c.product_id, c.valid_from, c.old_price, c.new_price,
           count(*) FILTER (u.date < c.valid_from) AS units_before,
           count(*) FILTER (u.date >= c.valid_from) AS units_after
    FROM changes c
    LEFT JOIN units u ON u.product_id = c.product_id AND u.date BETWEEN c.valid_from - 7 AND c.valid_from + 6
    WHERE c.old_price <> c.new_price
    GROUP BY ALL
), totals AS (
    SELECT v.valid_from,
           (SELECT count(*) FROM units WHERE date >= v.valid_from - 7 AND date < v.valid_from) AS all_before,
           (SELECT count(*) FROM units WHERE date >= v.valid_from AND date <= v.valid_from + 6) AS all_after
    FROM (SELECT DISTINCT valid_from FROM own) v
)
SELECT product_id, valid_from, old_price, new_price, units_before, units_after,
       units_before::DOUBLE / nullif(all_before, 0) AS share_before,
       units_after::DOUBLE / nullif(all_after, 0) AS share_after
FROM own JOIN totals USING (valid_from)
