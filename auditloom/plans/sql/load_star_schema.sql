SELECT
    event_id, event_time, event_name, event_source, region, user_agent, error_code,
    caller.user_name, caller.principal_id, caller.identity_arn, role.issuer_arn, role.issuer_name
FROM (FROM {{first_deliveries}} ANTI JOIN event_facts USING (event_id, event_time)) AS fact
JOIN {{merged_callers}} AS caller
    ON [caller.principal_id, caller.identity_arn, caller.access_key_id]
        IS NOT DISTINCT FROM [fact.principal_id, fact.identity_arn, fact.access_key_id]
    AND (len(origin) = 0 OR origin IS NOT DISTINCT FROM [fact.identity_type, fact.identity_account, fact.invoked_by])
LEFT JOIN (FROM {{merged_issuers}} WHERE issuer_principal_id <> '' OR issuer_arn <> '') AS role
    ON role.issuer_principal_id IS NOT DISTINCT FROM fact.issuer_principal_id
    AND role.issuer_arn IS NOT DISTINCT FROM fact.issuer_arn
