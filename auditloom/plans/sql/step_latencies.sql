SELECT
    event_id, event_time, request_id, event_source, event_name,
    epoch_ms(utc) - lag(epoch_ms(utc)) OVER (PARTITION BY request_id ORDER BY event_time, event_id) AS latency_ms,
    if(latency_ms < 10, 'fast', if(latency_ms < 100, 'normal', if(latency_ms < 500, 'slow', 'very_slow')))
        AS latency_class
FROM {{events}}
WHERE event_name IS NOT NULL AND request_id IS NOT NULL
