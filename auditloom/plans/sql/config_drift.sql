WITH changes AS (FROM {{event_fields}} WHERE error_code IS NULL AND json_type(params, '$.functionName') = 'VARCHAR')
SELECT
    changed.event_id, changed.event_time, changed.recipient_account_id, changed.function_name,
    changed.event_name, changed.identity_arn,
    max(made.event_time) AS last_created_at
FROM changes AS changed
LEFT JOIN (FROM changes WHERE op ^@ 'create') AS made
    ON made.function_name = changed.function_name
    AND made.recipient_account_id IS NOT DISTINCT FROM changed.recipient_account_id
    AND made.event_time <= changed.event_time
WHERE changed.op ^@ 'update'
GROUP BY ALL
HAVING count(*) FILTER (made.utc >= changed.utc - INTERVAL 24 HOUR) = 0
