SELECT identity_id, event_name, count(*) AS estimated_calls
FROM audit_events
WHERE event_name IS NOT NULL
GROUP BY ALL
HAVING estimated_calls * 200 >= (SELECT count(event_name) FROM audit_events)
