SELECT DISTINCT ads_campaign, user_id FROM campaign_members WHERE ads_campaign IS NOT NULL AND user_id IS NOT NULL
