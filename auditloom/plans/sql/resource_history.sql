SELECT
    resource_name, event_id, event_time,
    row_number() OVER (PARTITION BY resource_name ORDER BY event_time, event_id) AS step,
    event_name, event_source, identity_arn, read_only, error_code
FROM (SELECT DISTINCT resource_name, event_id, event_time FROM event_resources WHERE resource_name IS NOT NULL)
JOIN audit_events USING (event_id, event_time)
