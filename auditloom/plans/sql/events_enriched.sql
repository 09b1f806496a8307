WITH texts AS (SELECT map(list(value_id), list(value_text)) AS text_of FROM dimension_values)
SELECT
    event_id, event_time, event_time_epoch,
    text_of[event_name_id] AS event_name,
    text_of[source_id] AS event_source,
    text_of[region_id] AS region,
    text_of[user_agent_id] AS user_agent,
    text_of[error_code_id] AS error_code,
    error_message,
    text_of[type_id] AS event_type,
    text_of[category_id] AS event_category,
    user_name, access_key_id, identity_type, principal_id, identity_arn, identity_account,
    text_of[invoker_id] AS invoked_by,
    issuer_type, issuer_arn, issuer_name,
    request_id, shared_event_id, recipient_account_id, source_ip, vpc_endpoint_id, event_version,
    read_only, management_event, mfa_authenticated, session_creation_date,
    request_parameters, response_elements, additional_event_data, service_event_details, tls_details
FROM (SELECT *, (FROM texts) AS text_of FROM event_facts)
JOIN identities USING (identity_id)
LEFT JOIN issuers USING (issuer_id)
WHERE event_name IS NOT NULL AND event_source IS NOT NULL AND region IS NOT NULL
