SELECT event_id, event_time, user_name, event_name, event_source, source_ip, role_arn, policy_arn
FROM {{event_fields}}
WHERE kind = 'iamuser' AND NOT mfa_authenticated
    AND regexp_matches(op, 'create|delete|put|attach|detach') AND regexp_matches(op, 'role|policy|user|group|accesskey')
ORDER BY event_time DESC, event_id
LIMIT 15
