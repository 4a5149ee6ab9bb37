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
),
cancelled2 AS (
    SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'
),
deliveries AS (
    SELECT courier_id, CAST(time AS DATE) AS date, count(DISTINCT order_id) AS deliveries
    FROM courier_actions
    WHERE action = 'deliver_order' AND order_id NOT IN (SELECT order_id FROM cancelled2)
    GROUP BY courier_id, CAST(time AS DATE)
),
earnings AS (
    SELECT courier_id, date, deliveries,
           CAST(150 * deliveries AS DECIMAL(38,2)) AS piece_pay,
           CAST(CASE WHEN deliveries >= 5 THEN CASE WHEN date < DATE '2022-09-01' THEN 400 ELSE 500 END ELSE 0 END AS DECIMAL(38,2)) AS bonus
    FROM deliveries
),
pay AS (
    SELECT date, count(*) AS couriers, count(*) FILTER (WHERE bonus > 0) AS bonus_couriers,
           CAST(sum(deliveries) AS BIGINT) AS deliveries, CAST(sum(piece_pay + bonus) AS DECIMAL(38,2)) AS courier_pay
    FROM earnings GROUP BY date
),
counts AS (SELECT CAST(creation_time AS DATE) AS date, count(DISTINCT order_id) AS orders FROM valid GROUP BY 1),
costs AS (
    SELECT counts.date,
           CASE WHEN counts.date < DATE '2022-09-01' THEN 120000 + 140 * counts.orders ELSE 150000 + 115 * counts.orders END
           + pay.courier_pay AS costs
    FROM counts JOIN pay USING (date)
),
rt AS (SELECT date, sum(price) AS revenue, sum(unit_tax) AS tax FROM taxed GROUP BY date),
fin AS (
    SELECT date, revenue, costs, tax, revenue - costs - tax AS gross_profit
    FROM rt JOIN costs USING (date)
),
tot AS (
    SELECT *,
           sum(revenue) OVER w AS total_revenue, sum(costs) OVER w AS total_costs,
           sum(tax) OVER w AS total_tax, sum(gross_profit) OVER w AS total_gross_profit
    FROM fin
    WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT date, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(costs AS DECIMAL(38,2)) AS costs,
       CAST(tax AS DECIMAL(38,2)) AS tax, CAST(gross_profit AS DECIMAL(38,2)) AS gross_profit,
       CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue, CAST(total_costs AS DECIMAL(38,2)) AS total_costs,
       CAST(total_tax AS DECIMAL(38,2)) AS total_tax, CAST(total_gross_profit AS DECIMAL(38,2)) AS total_gross_profit,
       CASE WHEN (revenue) <> 0 THEN CAST(CAST(sign(CAST((gross_profit) * 100 AS HUGEINT)) * sign(CAST((revenue) * 100 AS HUGEINT)) * ((20000 * abs(CAST((gross_profit) * 100 AS HUGEINT)) + abs(CAST((revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((revenue) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS gross_profit_ratio,
       CASE WHEN (total_revenue) <> 0 THEN CAST(CAST(sign(CAST((total_gross_profit) * 100 AS HUGEINT)) * sign(CAST((total_revenue) * 100 AS HUGEINT)) * ((20000 * abs(CAST((total_gross_profit) * 100 AS HUGEINT)) + abs(CAST((total_revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((total_revenue) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS total_gross_profit_ratio
FROM tot ORDER BY date
