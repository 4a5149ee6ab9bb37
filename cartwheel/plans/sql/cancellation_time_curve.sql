WITH orders AS (
  SELECT order_id, min(time) FILTER (WHERE action = 'create_order') AS created,
         min(time) FILTER (WHERE action = 'cancel_order') AS cancelled
  FROM user_actions GROUP BY order_id
), aged AS (
  SELECT greatest(0, datediff('second', created, coalesce(cancelled, (SELECT max(time) FROM user_actions))) // 60) AS age,
         cancelled IS NOT NULL AS gone
  FROM orders WHERE created IS NOT NULL
), ages AS (
  SELECT DISTINCT age FROM aged WHERE gone
), counted AS (
  SELECT age, (SELECT count(*) FROM aged a WHERE a.age >= ages.age) AS at_risk,
         (SELECT count(*) FROM aged a WHERE a.age = ages.age AND gone) AS cancelled
  FROM ages
)
SELECT CAST(age AS BIGINT) AS age_minutes, at_risk, cancelled,
       1 - product(1 - cancelled / at_risk) OVER (ORDER BY age) AS cancelled_share
FROM counted
