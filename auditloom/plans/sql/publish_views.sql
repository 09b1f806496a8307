WITH named AS (FROM audit_events WHERE event_name IS NOT NULL)
SELECT 'events_enriched' AS view_name, count(*) AS row_count FROM {{enriched}}
UNION ALL SELECT 'human_activity', count(*) FROM {{human_calls}}
UNION ALL SELECT 'credential_analysis', count(*) FROM named
UNION ALL SELECT 'service_classification', count(DISTINCT event_source) FROM named
UNION ALL
SELECT 'service_interactions', count(DISTINCT (invoked_by, event_source, event_name))
FROM named
WHERE invoked_by IS NOT NULL
