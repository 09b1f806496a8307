SELECT
    utc::DATE AS event_date,
    count(*) AS total_events,
    count(DISTINCT event_source) AS services,
    count(DISTINCT identity_id) AS callers,
    count(DISTINCT request_id) AS requests,
    count(*) FILTER (read_only) AS read_calls,
    count(*) FILTER (NOT read_only) AS write_calls,
    count(DISTINCT request_id) FILTER (NOT read_only) AS write_requests,
    round(1000 * read_calls / total_events) / 10 AS read_pct
FROM {{events}}
GROUP BY event_date
ORDER BY event_date DESC
LIMIT 14
