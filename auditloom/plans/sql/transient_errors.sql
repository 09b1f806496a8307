SELECT
    event_name, error_code, error_message,
    count(*) AS failures,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    date_diff('second', min(utc), max(utc)) AS span_seconds
FROM {{events}}
WHERE event_name IS NOT NULL AND error_code IS NOT NULL AND (
    regexp_matches(err, 'notyet|notfound|throttl|conflict| propagat')
    OR regexp_matches(lower(error_message), 'not yet|not found|still propagat|eventual|retry')
)
GROUP BY ALL
