WITH people AS (
    SELECT user_id, CAST(min(time) AS DATE) AS start_date FROM user_actions GROUP BY user_id
), worth AS (
    SELECT order_id, CAST(creation_time AS DATE) AS date, sum(price) AS value
    FROM (SELECT order_id, creation_time, unnest(product_ids) AS product_id FROM (SELECT DISTINCT * FROM shop_orders))
    JOIN products USING (product_id)
    WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order' AND order_id IS NOT NULL)
    GROUP BY ALL
), spent AS (
    SELECT user_id, sum(value) AS revenue
    FROM (SELECT DISTINCT user_id, order_id FROM user_actions WHERE action = 'create_order')
    JOIN worth USING (order_id) JOIN people USING (user_id)
    WHERE date BETWEEN start_date AND start_date + 6
    GROUP BY user_id
), facts AS (
    SELECT p.user_id, start_date, coalesce(revenue, 0)::DOUBLE AS revenue,
           EXISTS (SELECT 1 FROM user_actions a WHERE a.user_id = p.user_id AND CAST(a.time AS DATE) = p.start_date + 7)::INT AS retained
    FROM people p LEFT JOIN spent USING (user_id)
), organic AS (
    SELECT start_date, avg(revenue) AS organic_revenue, avg(retained) AS organic_retained
    FROM facts WHERE user_id NOT IN (SELECT user_id FROM campaign_members WHERE user_id IS NOT NULL AND ads_campaign IS NOT NULL)
    GROUP BY start_date
)
SELECT ads_campaign, count(*) AS members, avg(revenue) AS revenue_per_member, avg(organic_revenue) AS organic_revenue,
       avg(retained) AS retention, avg(organic_retained) AS organic_retention
FROM (SELECT DISTINCT ads_campaign, user_id FROM campaign_members WHERE ads_campaign IS NOT NULL)
JOIN facts USING (user_id) JOIN organic USING (start_date)
GROUP BY ads_campaign
