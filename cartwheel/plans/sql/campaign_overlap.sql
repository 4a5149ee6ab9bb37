WITH m AS (SELECT DISTINCT ads_campaign, user_id FROM campaign_members WHERE ads_campaign IS NOT NULL AND user_id IS NOT NULL),
sizes AS (SELECT ads_campaign, count(*) AS n FROM m GROUP BY 1)
SELECT a.ads_campaign AS campaign_a, b.ads_campaign AS campaign_b, CAST(count(*) AS BIGINT) AS shared_users,
       CAST(sa.n AS BIGINT) AS members_a, CAST(sb.n AS BIGINT) AS members_b
FROM m a JOIN m b ON a.user_id = b.user_id AND a.ads_campaign < b.ads_campaign
JOIN sizes sa ON sa.ads_campaign = a.ads_campaign JOIN sizes sb ON sb.ads_campaign = b.ads_campaign
GROUP BY 1, 2, 4, 5 ORDER BY 1, 2
