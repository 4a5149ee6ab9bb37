WITH fs AS (
    SELECT 'user' AS entity, user_id AS entity_id, CAST(min(time) AS DATE) AS first_date
    FROM user_actions GROUP BY user_id
    UNION ALL
    SELECT 'courier' AS entity, courier_id AS entity_id, CAST(min(time) AS DATE) AS first_date
    FROM courier_actions GROUP BY courier_id
)
SELECT entity, first_date AS date, CAST(count(*) AS BIGINT) AS new_entities
FROM fs GROUP BY entity, first_date ORDER BY entity, date
