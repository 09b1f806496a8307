-- Valid envelopes, repeats included, with the payload fields that several jobs use.
SELECT
    *,
    body ->> '$.awsRegion' AS region,
    body ->> '$.userAgent' AS user_agent,
    body ->> '$.errorCode' AS error_code,
    body ->> '$.eventType' AS event_type,
    body ->> '$.eventCategory' AS event_category,
    body ->> '$.userIdentity.type' AS identity_type,
    body ->> '$.userIdentity.principalId' AS principal_id,
    body ->> '$.userIdentity.arn' AS identity_arn,
    body ->> '$.userIdentity.accountId' AS identity_account,
    body ->> '$.userIdentity.invokedBy' AS invoked_by,
    body -> '$.userIdentity.sessionContext.sessionIssuer' AS any_issuer,
    CASE WHEN (any_issuer ->> 'arn') <> '' OR (any_issuer ->> 'principalId') <> '' THEN any_issuer END AS issuer,
    issuer ->> 'type' AS issuer_type,
    issuer ->> 'principalId' AS issuer_principal_id,
    issuer ->> 'arn' AS issuer_arn,
    issuer ->> 'userName' AS issuer_name,
    issuer ->> 'accountId' AS issuer_account,
    (coalesce(len(resources), 0) + coalesce(json_array_length(body, '$.resources'), 0))::BIGINT AS resource_count
FROM {{checked_envelopes}}
WHERE reason IS NULL
