WITH gaps AS (
    SELECT
        *,
        epoch(utc) - lag(epoch(utc)) OVER (PARTITION BY invoked_by, identity_id, event_name ORDER BY utc) AS gap
    FROM {{events}}
    WHERE invoked_by IS NOT NULL AND event_name IS NOT NULL
)
SELECT
    invoked_by, identity_id, event_name,
    count(*) AS calls,
    count(*) FILTER (gap BETWEEN 55 AND 65) AS regular_gaps,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM gaps
GROUP BY ALL
HAVING regular_gaps >= 2
