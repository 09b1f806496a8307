SELECT
    event_id, event_time,
    CASE
        WHEN kind = 'assumedrole' AND via IS NOT NULL THEN 'service_self_auth'
        WHEN kind = 'iamuser' AND mfa_authenticated THEN 'human_with_mfa'
        WHEN kind = 'assumedrole' AND via IS NULL AND issuer_name NOT ILIKE 'AWSServiceRole%' THEN 'application_role'
    END AS auth_pattern,
    recipient_account_id,
    CASE auth_pattern
        WHEN 'service_self_auth' THEN invoked_by
        WHEN 'human_with_mfa' THEN identity_arn
        ELSE issuer_arn
    END AS actor,
    identity_id, event_source, event_name
FROM {{events}}
WHERE auth_pattern IS NOT NULL
