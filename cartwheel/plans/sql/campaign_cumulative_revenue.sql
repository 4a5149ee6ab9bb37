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
members AS (
    SELECT DISTINCT ads_campaign, user_id FROM campaign_members
    WHERE ads_campaign IS NOT NULL AND user_id IS NOT NULL
),
first_seen AS (
    SELECT user_id, CAST(min(time) AS DATE) AS start_date FROM user_actions GROUP BY user_id
),
cancelled2 AS (
    SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'
),
valid_creates AS (
    SELECT user_id, order_id FROM user_actions
    WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM cancelled2)
),
payers AS (
    SELECT m.ads_campaign, m.user_id, f.start_date
    FROM members m JOIN first_seen f USING (user_id)
    WHERE m.user_id IN (SELECT user_id FROM valid_creates)
),
camp_orders AS (
    SELECT DISTINCT p.ads_campaign, vc.order_id
    FROM payers p JOIN valid_creates vc USING (user_id)
),
camp_daily AS (
    SELECT co.ads_campaign, ov.date, sum(ov.revenue) AS revenue
    FROM camp_orders co JOIN order_value ov USING (order_id)
    GROUP BY co.ads_campaign, ov.date
),
camp_cum AS (
    SELECT ads_campaign, date, revenue,
           sum(revenue) OVER (PARTITION BY ads_campaign ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
    FROM camp_daily
)
SELECT ads_campaign, date, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(cumulative_revenue AS DECIMAL(38,2)) AS cumulative_revenue
FROM camp_cum ORDER BY ads_campaign, date
