SELECT
    mfa_authenticated, identity_type,
    count(*) AS calls,
    count(DISTINCT event_name) AS operations,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM {{events}}
WHERE event_name IS NOT NULL AND kind IN ('iamuser', 'assumedrole')
GROUP BY ALL
