WITH fetched AS (
    SELECT raw.*, stored.event_id IS NULL AS is_new
    FROM {{checked_envelopes}} AS raw
    LEFT JOIN audit_events AS stored ON stored.event_id = raw.event_id AND stored.event_time = raw.event_time
)
SELECT
    day AS fetch_date,
    count(fetch_seq) AS envelopes,
    count(*) FILTER (status = 'processed') AS processed,
    count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status = 'failed') AS failed,
    count(DISTINCT (event_id, event_time)) FILTER (status = 'processed' AND is_new) AS new_events
FROM {{load_window}} LEFT JOIN fetched ON fetched.fetch_date = day
WHERE pending
GROUP BY day
