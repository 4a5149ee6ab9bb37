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
order_value AS (
    SELECT order_id, date, sum(price) AS revenue, count(*) AS units FROM items GROUP BY order_id, date
),
creators AS (
    SELECT DISTINCT ON (order_id) order_id, user_id FROM user_actions
    WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled)
),
purchases AS (
    SELECT c.user_id, v.order_id, v.creation_time, CAST(v.creation_time AS DATE) AS date,
           coalesce(ov.revenue, 0) AS value
    FROM valid v JOIN creators c USING (order_id) LEFT JOIN order_value ov USING (order_id)
),
firsts AS (
    SELECT user_id, arg_min(order_id, (creation_time, order_id)) AS first_order_id,
           CAST(min(creation_time) AS DATE) AS first_date
    FROM purchases GROUP BY user_id
),
pf AS (SELECT p.*, f.first_order_id, f.first_date FROM purchases p JOIN firsts f USING (user_id)),
refd AS (SELECT CAST(max(time) AS DATE) AS d FROM user_actions),
pu AS (
    SELECT user_id, CAST((SELECT d FROM refd) - max(date) AS BIGINT) AS recency_days, count(*) AS frequency,
           CAST(sum(value) AS DECIMAL(38,2)) AS monetary
    FROM purchases GROUP BY user_id
),
n AS (SELECT count(*) AS n FROM pu),
s AS (
    SELECT pu.*,
        1 + CAST(floor(5 * (SELECT count(*) FROM pu p2 WHERE p2.recency_days > pu.recency_days) / (SELECT n FROM n)) AS INTEGER) AS r_score,
        1 + CAST(floor(5 * (SELECT count(*) FROM pu p2 WHERE p2.frequency < pu.frequency) / (SELECT n FROM n)) AS INTEGER) AS f_score,
        1 + CAST(floor(5 * (SELECT count(*) FROM pu p2 WHERE p2.monetary < pu.monetary) / (SELECT n FROM n)) AS INTEGER) AS m_score
    FROM pu
)
SELECT user_id, recency_days, CAST(frequency AS BIGINT) AS frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment
FROM s
