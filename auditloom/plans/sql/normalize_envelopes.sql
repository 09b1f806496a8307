SELECT
    event_id, event_time,
    floor(epoch(envelope_time))::BIGINT AS event_time_epoch,
    event_name, event_source, region, user_agent, error_code,
    body ->> '$.errorMessage' AS error_message,
    event_type, event_category, user_name, access_key_id,
    identity_type, principal_id, identity_arn, identity_account, invoked_by, issuer_type, issuer_arn, issuer_name,
    body ->> '$.requestID' AS request_id,
    body ->> '$.sharedEventID' AS shared_event_id,
    body ->> '$.recipientAccountId' AS recipient_account_id,
    body ->> '$.sourceIPAddress' AS source_ip,
    body ->> '$.vpcEndpointId' AS vpc_endpoint_id,
    body ->> '$.eventVersion' AS event_version,
    (read_only IN ('true', 'True', 'TRUE')) IS TRUE AS read_only,
    ((body -> '$.managementEvent')::VARCHAR = 'true') IS TRUE AS management_event,
    ((attributes -> 'mfaAuthenticated')::VARCHAR = '"true"') IS TRUE AS mfa_authenticated,
    CASE WHEN regexp_full_match(created, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN try_cast(regexp_replace(created, '\.\d+', '') AS TIMESTAMPTZ)
    END AS session_creation_date,
    issuer_principal_id, issuer_account,
    ((body -> '$.requestParameters.includeAllInstances')::VARCHAR = 'true') IS TRUE AS include_all_instances,
    coalesce(nullif((body -> '$.requestParameters')::VARCHAR, 'null'), '{}') AS request_parameters,
    nullif((body -> '$.responseElements')::VARCHAR, 'null') AS response_elements,
    nullif((body -> '$.additionalEventData')::VARCHAR, 'null') AS additional_event_data,
    nullif((body -> '$.serviceEventDetails')::VARCHAR, 'null') AS service_event_details,
    nullif((body -> '$.tlsDetails')::VARCHAR, 'null') AS tls_details
FROM (
    SELECT *, body -> '$.userIdentity.sessionContext.attributes' AS attributes, attributes ->> 'creationDate' AS created
    FROM {{first_deliveries}}
)
