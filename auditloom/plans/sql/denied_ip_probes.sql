SELECT
    source_ip,
    count(*) AS failures,
    count(DISTINCT identity_arn) AS callers,
    count(DISTINCT event_source) AS services,
    array_to_string([pair[2] FOR pair IN list_sort(list(DISTINCT [op, event_name]))], ',') AS operation_list,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    date_diff('second', min(utc), max(utc)) // 60 AS span_minutes
FROM {{events}}
WHERE event_name IS NOT NULL AND err ^@ 'accessdenied'
GROUP BY source_ip
HAVING failures > 5
