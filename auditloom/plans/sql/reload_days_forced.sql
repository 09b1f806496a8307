WITH days AS (SELECT DATE '2026-04-24' - back::INTEGER AS day FROM range(3) AS days(back)),
before AS (SELECT event_id, event_time, timezone('UTC', event_time)::DATE AS day FROM audit_events),
kept AS (FROM before ANTI JOIN days USING (day)),
winners AS (
    SELECT DISTINCT ON (event_id, event_time) event_id, event_time, resource_count
    FROM {{deliveries}}
    WHERE fetch_date IN (FROM days)
    ORDER BY fetch_seq
),
tally(event_date, earlier, later, resources) AS (
    SELECT day, 0, 0, 0 FROM days
    UNION ALL SELECT day, 1, 0, 0 FROM before
    UNION ALL SELECT day, 0, 1, 0 FROM kept
    UNION ALL
    SELECT timezone('UTC', event_time)::DATE AS day, 0, 0, 1 FROM event_resources WHERE day NOT IN (FROM days)
    UNION ALL
    SELECT timezone('UTC', event_time)::DATE, 0, 1, resource_count
    FROM winners ANTI JOIN kept USING (event_id, event_time)
)
SELECT
    event_date,
    event_date BETWEEN DATE '2026-04-22' AND DATE '2026-04-24' AS reloaded,
    sum(earlier)::BIGINT AS events_before,
    sum(later)::BIGINT AS events_after,
    sum(resources)::BIGINT AS resources_after
FROM tally
GROUP BY event_date
HAVING reloaded OR events_after > 0
