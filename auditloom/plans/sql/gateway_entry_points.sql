SELECT event_id, event_time, request_id, event_name, api_resource, http_method, stage, identity_arn, source_ip
FROM {{event_fields}}
WHERE src ^@ 'apigateway.' AND regexp_matches(op, 'invoke|execute')
ORDER BY event_time DESC, event_id
LIMIT 5
