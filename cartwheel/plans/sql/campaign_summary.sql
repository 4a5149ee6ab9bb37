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
),
cac AS (
    SELECT ads_campaign, min(start_date) AS cohort_start, count(*) AS payers FROM payers GROUP BY ads_campaign
),
pb AS (
    SELECT c.ads_campaign, c.date - cac.cohort_start AS off,
           CASE WHEN (cac.payers) <> 0 THEN CAST(CAST(sign(CAST((c.cumulative_revenue) * 100 AS HUGEINT)) * sign(CAST((cac.payers) * 100 AS HUGEINT)) * ((200 * abs(CAST((c.cumulative_revenue) * 100 AS HUGEINT)) + abs(CAST((cac.payers) * 100 AS HUGEINT))) // (2 * abs(CAST((cac.payers) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS cumulative_arppu,
           CASE WHEN (cac.payers) <> 0 THEN CAST(CAST(sign(CAST((250000) * 100 AS HUGEINT)) * sign(CAST((cac.payers) * 100 AS HUGEINT)) * ((200 * abs(CAST((250000) * 100 AS HUGEINT)) + abs(CAST((cac.payers) * 100 AS HUGEINT))) // (2 * abs(CAST((cac.payers) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS cac
    FROM camp_cum c JOIN cac USING (ads_campaign)
),
reach AS (
    SELECT ads_campaign, count(*) AS members,
           count(*) FILTER (WHERE user_id IN (SELECT user_id FROM user_actions)) AS active_members
    FROM members GROUP BY 1
),
rev AS (SELECT ads_campaign, sum(revenue) AS revenue FROM camp_daily GROUP BY 1),
pd AS (SELECT ads_campaign, min(off) AS payback_day FROM pb WHERE cumulative_arppu >= cac GROUP BY 1)
SELECT reach.ads_campaign, CAST(reach.members AS BIGINT) AS members, CAST(reach.active_members AS BIGINT) AS active_members,
       CAST(coalesce(cac.payers, 0) AS BIGINT) AS payers, CASE WHEN (cac.payers) <> 0 THEN CAST(CAST(sign(CAST((250000) * 100 AS HUGEINT)) * sign(CAST((cac.payers) * 100 AS HUGEINT)) * ((200 * abs(CAST((250000) * 100 AS HUGEINT)) + abs(CAST((cac.payers) * 100 AS HUGEINT))) // (2 * abs(CAST((cac.payers) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS cac,
       CAST(coalesce(rev.revenue, 0) AS DECIMAL(38,2)) AS revenue, CASE WHEN (cac.payers) <> 0 THEN CAST(CAST(sign(CAST((coalesce(rev.revenue, 0)) * 100 AS HUGEINT)) * sign(CAST((cac.payers) * 100 AS HUGEINT)) * ((200 * abs(CAST((coalesce(rev.revenue, 0)) * 100 AS HUGEINT)) + abs(CAST((cac.payers) * 100 AS HUGEINT))) // (2 * abs(CAST((cac.payers) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS arppu,
       CAST(pd.payback_day AS BIGINT) AS payback_day
FROM reach LEFT JOIN cac USING (ads_campaign) LEFT JOIN rev USING (ads_campaign) LEFT JOIN pd USING (ads_campaign)
ORDER BY 1
