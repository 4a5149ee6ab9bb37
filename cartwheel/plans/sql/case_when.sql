SELECT DISTINCT CAST(creation_time AS DATE) AS date,
       CAST(CASE WHEN CAST(creation_time AS DATE) >= DATE '2022-09-01' THEN 150000 ELSE 120000 END AS DECIMAL(38,2)) AS fixed_cost,
       CAST(CASE WHEN CAST(creation_time AS DATE) >= DATE '2022-09-01' THEN 115 ELSE 140 END AS DECIMAL(38,2)) AS assembly_per_order,
       CAST(CASE WHEN CAST(creation_time AS DATE) >= DATE '2022-09-01' THEN 500 ELSE 400 END AS DECIMAL(38,2)) AS bonus
FROM shop_orders ORDER BY 1
