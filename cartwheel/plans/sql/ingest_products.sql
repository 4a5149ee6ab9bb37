WITH n AS (SELECT product_id, count(*) AS c FROM products GROUP BY product_id)
SELECT p.product_id, p.name, p.price,
       CAST(CASE WHEN p.name IN (SELECT name FROM reduced_vat_names) THEN 0.10 ELSE 0.20 END AS DECIMAL(3,2)) AS vat_rate
FROM products p JOIN n USING (product_id)
WHERE p.product_id IS NOT NULL AND p.name IS NOT NULL AND p.price IS NOT NULL AND p.price >= 0 AND n.c = 1
