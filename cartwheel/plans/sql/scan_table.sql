SELECT 'campaign_members' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM campaign_members
UNION ALL SELECT 'courier_actions', count(*) FROM courier_actions
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'reduced_vat_names', count(*) FROM reduced_vat_names
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'user_actions', count(*) FROM user_actions
ORDER BY 1
