SELECT
    source_ip,
    count(*) AS calls,
    count(DISTINCT event_source) AS services,
    count(DISTINCT principal_id) AS principals,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    array_to_string(
        [pair[2] FOR pair IN list_sort(list(DISTINCT [kind, identity_type]) FILTER (kind IS NOT NULL))], ','
    ) AS identity_types
FROM {{events}}
WHERE source_ip IS NOT NULL
GROUP BY source_ip
ORDER BY calls DESC, source_ip
LIMIT 15
