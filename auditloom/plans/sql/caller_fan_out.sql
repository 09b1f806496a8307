SELECT invoked_by AS caller_service, count(DISTINCT event_source) AS target_services, count(*) AS calls
FROM audit_events
WHERE event_name IS NOT NULL AND invoked_by IS NOT NULL
GROUP BY ALL
