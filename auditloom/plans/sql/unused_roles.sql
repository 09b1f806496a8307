WITH mentions AS (FROM {{event_fields}} WHERE json_type(params, '$.roleArn') = 'VARCHAR'),
used AS (
    SELECT role_arn FROM mentions WHERE error_code IS NULL AND op ^@ 'assumerole'
    UNION SELECT issuer_arn FROM audit_events
)
SELECT
    role_arn,
    count(*) AS reference_count,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM mentions ANTI JOIN used USING (role_arn)
GROUP BY ALL
