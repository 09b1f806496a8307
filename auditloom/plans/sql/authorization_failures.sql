SELECT
    event_id, event_time, event_name, event_source, identity_type, identity_arn, error_code, error_message,
    role_arn, policy_arn, source_ip
FROM {{event_fields}}
WHERE event_name IS NOT NULL AND regexp_matches(err, '^(accessdenied|unauthorized|forbidden)')
ORDER BY event_time DESC, event_id
LIMIT 20
