SELECT invoked_by AS caller_service, event_source AS target_service, event_name, count(*) AS interaction_count
FROM audit_events
WHERE event_name IS NOT NULL AND invoked_by IS NOT NULL
GROUP BY ALL
