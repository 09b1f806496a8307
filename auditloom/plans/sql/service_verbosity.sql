SELECT
    event_source,
    count(DISTINCT event_name) AS operations,
    count(*) AS calls,
    round(10 * calls / operations) / 10 AS calls_per_operation
FROM audit_events
WHERE event_name IS NOT NULL
GROUP BY event_source
ORDER BY operations DESC, event_source
LIMIT 15
