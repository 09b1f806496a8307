SELECT
    event_id, event_time,
    CASE
        WHEN kind = 'iamuser' THEN 'long_term_key'
        WHEN op = 'assumerole' AND kind = 'awsservice' THEN 'service_assumes_role'
        WHEN lower(principal_id) ^@ 'aroa' AND op <> 'assumerole' THEN 'role_session'
        WHEN via IS NOT NULL THEN 'service_principal'
        WHEN kind = 'awsservice' THEN 'aws_service'
        WHEN mfa_authenticated THEN 'mfa_session'
        WHEN contains(client, 'botocore') THEN 'sdk_session'
        WHEN contains(client, 'aws-cli') THEN 'cli'
        ELSE 'other'
    END AS credential_source,
    identity_type, principal_id, identity_arn, invoked_by, event_name, event_source,
    mfa_authenticated, session_creation_date
FROM {{events}}
WHERE event_name IS NOT NULL
