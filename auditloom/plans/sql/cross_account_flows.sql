SELECT
    identity_account, recipient_account_id,
    count(*) AS calls,
    count(DISTINCT principal_id) AS principals,
    count(error_code) AS errors,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM audit_events
WHERE identity_account <> recipient_account_id
GROUP BY ALL
