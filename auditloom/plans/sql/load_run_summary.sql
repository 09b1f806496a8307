WITH fetched AS (FROM {{checked_envelopes}} WHERE fetch_date IN (SELECT day FROM {{load_window}} WHERE pending)),
winners AS (SELECT DISTINCT ON (event_id, event_time) * FROM fetched WHERE reason IS NULL ORDER BY fetch_seq),
stored AS (
    SELECT event_source FROM audit_events
    UNION ALL SELECT event_source FROM winners ANTI JOIN audit_events USING (event_id, event_time)
)
SELECT
    count(*) FILTER (status = 'processed') AS processed,
    count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status = 'failed') AS failed,
    count(DISTINCT event_source) FILTER (reason IS NULL) AS services_seen,
    count(DISTINCT nullif(body ->> '$.errorCode', '')) FILTER (reason IS NULL) AS error_codes_seen,
    (SELECT count(*) FROM stored) AS store_events,
    (SELECT count(DISTINCT event_source) FROM stored) AS store_services
FROM fetched
