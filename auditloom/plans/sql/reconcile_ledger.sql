WITH missing AS (FROM {{first_deliveries}} ANTI JOIN audit_events USING (event_id, event_time)),
days AS (
    SELECT
        event_date,
        event_date IN (SELECT ingested_date FROM ingestion_log) AS logged,
        (SELECT count(*) FROM audit_events WHERE timezone('UTC', event_time)::DATE = event_date) AS stored_events,
        (SELECT count(*) FROM missing WHERE timezone('UTC', event_time)::DATE = event_date) AS missing_events
    FROM (SELECT DATE '2026-04-01' + range::INTEGER AS event_date FROM range(30))
)
SELECT
    *,
    if(logged, if(missing_events > 0, 'stale', 'complete'), if(stored_events > 0, 'partial', 'pending')) AS day_state
FROM days
