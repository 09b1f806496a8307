SELECT event_id, event_time, request_id, event_name, event_source, error_code, error_message, identity_arn, issuer_name
FROM audit_events
WHERE event_name IS NOT NULL AND error_code IS NOT NULL AND request_id IS NOT NULL
ORDER BY event_time DESC, event_id
LIMIT 5
