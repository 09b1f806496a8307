SELECT
    event_name,
    count(*) AS calls,
    count(*) FILTER (read_only) AS read_calls,
    count(*) FILTER (NOT read_only) AS write_calls,
    count(DISTINCT identity_type) AS identity_types
FROM {{events}}
WHERE event_name IS NOT NULL AND src ^@ 'ec2.'
GROUP BY ALL
ORDER BY calls DESC, event_name
LIMIT 30
