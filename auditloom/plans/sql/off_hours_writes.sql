SELECT
    event_id, event_time, identity_arn, event_name, event_source,
    hour(utc)::INTEGER AS hour_of_day,
    dayname(utc) AS day_name,
    source_ip, instance_type, bucket_name
FROM {{event_fields}}
WHERE event_name IS NOT NULL AND NOT read_only AND kind IN ('iamuser', 'assumedrole') AND NOT in_office_hours
ORDER BY event_time DESC, event_id
LIMIT 20
