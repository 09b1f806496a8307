SELECT
    event_id, event_time, event_name, identity_arn, identity_type, role_arn, session_name, issued_key, expiration,
    issuer_name, source_ip
FROM {{event_fields}}
WHERE op ^@ 'assumerole'
ORDER BY event_time DESC, event_id
LIMIT 10
