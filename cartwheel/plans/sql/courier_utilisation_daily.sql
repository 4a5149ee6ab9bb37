WITH spans AS (
    SELECT a.courier_id, 'order' AS kind, a.time AS s, d.time AS e
    FROM (SELECT DISTINCT * FROM courier_actions WHERE action = 'accept_order') a
    JOIN (SELECT DISTINCT * FROM courier_actions WHERE action = 'deliver_order') d USING (courier_id, order_id)
    UNION ALL
    SELECT courier_id, 'shift', shift_start, shift_end FROM (SELECT DISTINCT * FROM courier_shifts)
), days AS (
    SELECT courier_id, kind, s, e,
           unnest(generate_series(date_trunc('day', s)::TIMESTAMP, e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
    FROM spans WHERE e > s
), parts AS (
    SELECT courier_id, kind, day, greatest(s, day) AS s, least(e, day + INTERVAL 1 DAY) AS e FROM days
), slices AS (
    SELECT courier_id, day, edge AS s, lead(edge) OVER (PARTITION BY courier_id, day ORDER BY edge) AS e
    FROM (SELECT courier_id, day, s AS edge FROM parts UNION SELECT courier_id, day, e FROM parts)
), covered AS (
    SELECT x.courier_id, x.day, date_diff('microsecond', x.s, x.e) / 60e6 AS minutes,
           count(*) FILTER (p.kind = 'order') AS orders, count(*) FILTER (p.kind = 'shift') AS shifts
    FROM slices x JOIN parts p ON p.courier_id = x.courier_id AND p.day = x.day AND p.s <= x.s AND p.e >= x.e
    GROUP BY x.courier_id, x.day, x.s, x.e
)
SELECT courier_id, day::DATE AS date,
       coalesce(sum(minutes) FILTER (shifts > 0), 0) AS shift_minutes,
       coalesce(sum(minutes) FILTER (orders > 0), 0) AS busy_minutes,
       sum(minutes * orders) AS order_minutes,
       coalesce(sum(minutes) FILTER (shifts > 0 AND orders > 0), 0) / sum(minutes) FILTER (shifts > 0) AS utilisation
FROM covered GROUP BY courier_id, day
