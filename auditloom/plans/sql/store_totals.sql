SELECT count(*) AS store_events, count(DISTINCT event_source) AS store_services FROM audit_events
