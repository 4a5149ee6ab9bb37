WITH spans AS (
    SELECT a.courier_id, 'order' AS kind, a.time AS s, d.time AS e
    FROM (SELECT DISTINCT * FROM courier_actions WHERE action = 'accept_order') a
    JOIN (SELECT DISTINCT * FROM courier_actions WHERE action = 'deliver_order') d USING (courier_id, order_id)
    UNION ALL
    SELECT courier_id, 'shift', shift_start, shift_end FROM (SELECT DISTINCT * FROM courier_shifts)
), hours AS (
    SELECT courier_id, kind, s, e,
           unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour
    FROM spans WHERE e > s
), parts AS (
    SELECT courier_id, kind, hour, greatest(s, hour) AS s, least(e, hour + INTERVAL 1 HOUR) AS e FROM hours
), islands AS (
    SELECT courier_id, kind, hour, s, e,
           max(e) OVER (PARTITION BY courier_id, kind, hour ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM parts
), times AS (
    SELECT hour, count(DISTINCT courier_id) FILTER (kind = 'shift') AS couriers_on_shift,
           coalesce(sum(greatest(0, date_diff('microsecond', greatest(s, coalesce(reached, s)), e))) FILTER (kind = 'shift'), 0) / 60e6 AS shift_minutes,
           coalesce(sum(greatest(0, date_diff('microsecond', greatest(s, coalesce(reached, s)), e))) FILTER (kind = 'order'), 0) / 60e6 AS busy_minutes
    FROM islands GROUP BY hour
), counts AS (
    SELECT i.hour, i.s, count(DISTINCT p.courier_id) AS couriers, count(*) AS orders
    FROM (SELECT DISTINCT hour, s FROM parts WHERE kind = 'order') i
    JOIN parts p ON p.hour = i.hour AND p.kind = 'order' AND p.s <= i.s AND p.e > i.s
    GROUP BY i.hour, i.s
)
SELECT hour AS hour_start, couriers_on_shift, shift_minutes, busy_minutes,
       coalesce((SELECT max(couriers) FROM counts c WHERE c.hour = t.hour), 0) AS peak_busy_couriers,
       coalesce((SELECT max(orders) FROM counts c WHERE c.hour = t.hour), 0) AS peak_orders
FROM times t
