WITH waits AS (
    SELECT
        request_id, event_id, event_time, event_source, event_name,
        epoch_ms(utc) - lag(epoch_ms(utc)) OVER (request ORDER BY event_time, event_id) AS wait_ms,
        date_diff('millisecond', min(utc) OVER request, max(utc) OVER request) AS duration_ms
    FROM {{events}}
    WHERE event_name IS NOT NULL AND request_id IS NOT NULL
    WINDOW request AS (PARTITION BY request_id)
)
SELECT DISTINCT ON (request_id) *, round(1000 * wait_ms / duration_ms) / 10 AS wait_pct
FROM waits
WHERE duration_ms > 0
ORDER BY wait_ms DESC NULLS LAST, event_time, event_id
