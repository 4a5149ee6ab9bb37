SELECT name, CASE WHEN (count(*)) <> 0 THEN CAST(CAST(sign(CAST((sum(price)) * 100 AS HUGEINT)) * sign(CAST((count(*)) * 100 AS HUGEINT)) * ((200 * abs(CAST((sum(price)) * 100 AS HUGEINT)) + abs(CAST((count(*)) * 100 AS HUGEINT))) // (2 * abs(CAST((count(*)) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) END AS avg_price FROM products GROUP BY name
