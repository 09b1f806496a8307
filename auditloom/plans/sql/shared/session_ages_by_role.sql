-- All the ages that each role's estimated quantiles are ranked among.
SELECT issuer_name, list(epoch(event_time) - epoch(session_creation_date)) AS ages
FROM audit_events
WHERE issuer_name IS NOT NULL AND session_creation_date IS NOT NULL
GROUP BY ALL
