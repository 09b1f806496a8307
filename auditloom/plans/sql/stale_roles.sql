SELECT role_arn, count(*) AS reference_count, max(event_time) AS last_seen
FROM {{event_fields}}
WHERE event_name IS NOT NULL AND role_arn IS NOT NULL
GROUP BY ALL
ORDER BY last_seen, role_arn
LIMIT 20
