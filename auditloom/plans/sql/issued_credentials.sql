SELECT event_id, event_time, event_name, identity_arn, role_arn, issued_key, token[:8] AS token_prefix, source_identity
FROM {{event_fields}}
WHERE op = 'assumerole'
ORDER BY event_time DESC, event_id
LIMIT 5
