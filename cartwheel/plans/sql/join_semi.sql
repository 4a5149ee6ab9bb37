-- One row per order tells who placed it and whether it was ever cancelled.
WITH placed AS (
    SELECT
        order_id,
        max(CASE WHEN action = 'create_order' THEN user_id END) AS buyer,
        count(CASE WHEN action = 'cancel_order' THEN 1 END) AS cancellations
    FROM user_actions
    GROUP BY order_id
)
SELECT buyer AS user_id
FROM placed
WHERE buyer IS NOT NULL AND cancellations = 0
GROUP BY buyer
