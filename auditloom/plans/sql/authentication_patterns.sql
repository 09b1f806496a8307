SELECT
    auth_pattern, recipient_account_id, actor,
    count(*) AS calls,
    count(DISTINCT identity_id) AS callers,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM {{authenticated}}
GROUP BY ALL
