-- The true counts that the daily estimates must come close to.
WITH dated AS (SELECT *, timezone('UTC', event_time)::DATE AS event_date FROM audit_events)
SELECT
    event_date,
    count(*) AS total_events,
    count(DISTINCT identity_id) AS callers,
    count(DISTINCT request_id) AS requests,
    count(DISTINCT source_ip) AS addresses,
    (
        SELECT count(DISTINCT identity_id) FROM dated AS week
        WHERE week.event_date BETWEEN dated.event_date - 6 AND dated.event_date
    ) AS callers_7d
FROM dated
GROUP BY event_date
ORDER BY event_date
