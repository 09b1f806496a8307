SELECT
    utc::DATE AS event_date,
    count(*) AS total_events,
    count(DISTINCT event_source) AS services,
    count(DISTINCT identity_id) AS callers,
    count(DISTINCT request_id) FILTER (NOT read_only) AS write_requests
FROM {{events}}
GROUP BY ALL
ORDER BY event_date DESC
LIMIT 7
