SELECT event_id, event_time, event_name, event_source, principal_id, request_id, ok_or_error AS outcome
FROM {{events}}
WHERE event_name IS NOT NULL AND contains(lower(principal_id), ':autoscaling') AND utc > TIMESTAMP '2026-04-21 16:30:00'
ORDER BY event_time, event_id
LIMIT 20
