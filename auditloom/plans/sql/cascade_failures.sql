SELECT
    request_id,
    count(*) AS errors,
    count(DISTINCT event_source) AS services,
    array_to_string([pair[2] FOR pair IN list_sort(list(DISTINCT [src, event_source]))], ',') AS service_list,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    first(error_code ORDER BY event_time, event_id) AS first_error
FROM {{events}}
WHERE request_id IS NOT NULL AND error_code IS NOT NULL
GROUP BY request_id
HAVING errors >= 2
