SELECT
    identity_type,
    count(*) AS calls,
    count(DISTINCT event_source) AS services,
    count(DISTINCT event_name) AS operations,
    count(DISTINCT principal_id) AS principals,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM audit_events
WHERE event_name IS NOT NULL
GROUP BY ALL
