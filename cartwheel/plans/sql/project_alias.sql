WITH r AS (
    SELECT p.product_id, p.name, p.price,
           CASE WHEN p.name IN (SELECT name FROM reduced_vat_names) THEN 1000 ELSE 2000 END AS r
    FROM products p
),
t AS (
    SELECT *, CAST(CAST(sign(price) * ((2 * abs(CAST(price * 100 AS BIGINT)) * r + 10000 + r) // (2 * (10000 + r))) AS DECIMAL(18,0)) / 100 AS DECIMAL(38,2)) AS vat
    FROM r
)
SELECT product_id, name, price, CAST(r / 10000.0 AS DECIMAL(3,2)) AS vat_rate, vat,
       CAST(price - vat AS DECIMAL(38,2)) AS net_price
FROM t
