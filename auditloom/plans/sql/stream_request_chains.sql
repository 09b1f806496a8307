SELECT
    request_id,
    count(*) AS calls,
    count(DISTINCT event_source) AS services,
    count(error_code) AS errors,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    last(coalesce(error_code, 'OK') ORDER BY event_time, event_id) AS last_outcome
FROM audit_events
WHERE event_name IS NOT NULL AND request_id IS NOT NULL
GROUP BY ALL
HAVING calls > 1
