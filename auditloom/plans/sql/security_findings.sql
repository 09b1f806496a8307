WITH named AS (FROM {{events}} WHERE event_name IS NOT NULL),
findings AS (
    SELECT 'authorization_failure' AS finding, * FROM named
    WHERE regexp_matches(err, '^(accessdenied|unauthorized|forbidden)')
    UNION ALL
    SELECT 'probing_address', * FROM named
    WHERE err ^@ 'accessdenied'
    QUALIFY count(*) OVER (PARTITION BY source_ip) > 5
    UNION ALL
    SELECT 'cross_account', * FROM named WHERE identity_account <> recipient_account_id
    UNION ALL
    SELECT 'sensitive_without_mfa', * FROM named
    WHERE kind = 'iamuser' AND NOT mfa_authenticated
        AND regexp_matches(op, 'create|delete|put|attach|detach')
        AND regexp_matches(op, 'role|policy|user|group|accesskey')
    UNION ALL
    SELECT 'off_hours_write', * FROM named
    WHERE NOT read_only AND kind IN ('iamuser', 'assumedrole') AND NOT in_office_hours
)
SELECT finding, event_id, event_time, recipient_account_id, identity_arn, event_name, event_source, source_ip
FROM findings
