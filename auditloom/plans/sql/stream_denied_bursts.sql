SELECT
    source_ip,
    timezone('UTC', time_bucket(INTERVAL 10 MINUTE, utc)) AS window_start,
    count(*) AS failures,
    count(DISTINCT identity_arn) AS callers,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM {{events}}
WHERE event_name IS NOT NULL AND err ^@ 'accessdenied'
GROUP BY ALL
HAVING failures > 5
