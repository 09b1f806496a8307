SELECT
    identity_id, session_creation_date,
    count(*) AS calls,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    (epoch(last_seen) - epoch(session_creation_date))::BIGINT AS age_seconds
FROM audit_events
WHERE session_creation_date IS NOT NULL
GROUP BY identity_id, session_creation_date
