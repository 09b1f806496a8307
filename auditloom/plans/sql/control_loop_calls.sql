SELECT
    event_id, event_time, event_name, event_source, identity_type, user_name, issuer_name, invoked_by,
    instance_id, all_instances, ok_or_error AS outcome
FROM {{event_fields}}
WHERE event_name IS NOT NULL AND (via ^@ 'autoscaling.' OR contains(lower(issuer_name), 'autoscaling'))
ORDER BY event_time DESC, event_id
LIMIT 20
