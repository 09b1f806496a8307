WITH invocations AS (FROM {{event_fields}} WHERE op = 'invoke')
SELECT DISTINCT ON (entry.event_id, entry.event_time)
    entry.event_id, entry.event_time, request_id, entry.api_resource,
    partner.event_id AS function_event_id,
    partner.function_name,
    date_diff('second', entry.utc, partner.utc) AS gap_seconds
FROM invocations AS entry JOIN invocations AS partner USING (request_id)
WHERE entry.src ^@ 'apigateway.' AND partner.src ^@ 'lambda.' AND partner.event_time >= entry.event_time
ORDER BY partner.event_time, partner.event_id
