WITH RECURSIVE edges AS (
    SELECT DISTINCT recipient_account_id, invoked_by, event_source
    FROM audit_events
    WHERE event_name IS NOT NULL AND invoked_by IS NOT NULL AND recipient_account_id IS NOT NULL
),
walks(recipient_account_id, caller_service, reached_service, steps) AS (
    SELECT *, 1 FROM edges
    UNION
    SELECT recipient_account_id, caller_service, event_source, steps + 1
    FROM walks JOIN edges USING (recipient_account_id)
    -- A shortest path leaves each service at most once.
    WHERE invoked_by = reached_service AND steps < (SELECT count(DISTINCT invoked_by) FROM edges)
)
SELECT recipient_account_id, caller_service, reached_service, min(steps) AS hops
FROM walks
WHERE caller_service <> reached_service
GROUP BY ALL
