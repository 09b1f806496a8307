SELECT
    event_id, event_time, request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY event_time, event_id) AS step,
    event_source, event_name, identity_type,
    coalesce(error_code, 'OK') AS outcome,
    if(read_only, 'read', 'write') AS access_kind,
    user_name, issuer_name, source_ip
FROM audit_events
WHERE event_name IS NOT NULL AND request_id IS NOT NULL
