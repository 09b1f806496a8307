SELECT
    event_name, event_source,
    count(*) AS calls,
    round(10000 * calls / (SELECT count(event_name) FROM audit_events)) / 100 AS pct,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM audit_events
WHERE event_name IS NOT NULL
GROUP BY event_name, event_source
ORDER BY calls DESC, event_name, event_source
LIMIT 20
