WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, event_name ORDER BY event_time, event_id) = 1 AS is_first
    FROM {{events}}
    WHERE event_name IS NOT NULL AND request_id IS NOT NULL
)
SELECT
    request_id,
    count(*) AS calls,
    count(DISTINCT event_source) AS services,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    date_diff('millisecond', min(utc), max(utc)) AS duration_ms,
    string_agg(event_name, ' → ' ORDER BY event_time, event_id) FILTER (is_first) AS call_sequence
FROM steps
GROUP BY request_id
HAVING calls > 1
ORDER BY calls DESC, request_id
LIMIT 10
