SELECT DISTINCT span_request_id, issuer_name, issuer_arn, event_source, event_name, event_time
FROM {{span_members}}
WHERE issuer_arn IS NOT NULL
