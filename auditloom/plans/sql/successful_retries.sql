WITH throttled AS (SELECT request_id, event_time FROM {{events}} WHERE contains(err, 'throttl')),
retried AS (
    SELECT request_id, throttled_at, min(event_time) AS succeeded_at
    FROM (SELECT request_id, min(event_time) AS throttled_at FROM throttled GROUP BY ALL)
    JOIN audit_events USING (request_id)
    WHERE error_code IS NULL AND event_time >= throttled_at
    GROUP BY ALL
)
SELECT
    request_id, throttled_at, succeeded_at,
    count(*) AS throttled_calls,
    (epoch(succeeded_at) - epoch(throttled_at))::BIGINT AS wait_seconds
FROM retried JOIN throttled USING (request_id)
WHERE event_time <= succeeded_at
GROUP BY ALL
