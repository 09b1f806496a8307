-- The pages' entries stand in for the envelope table in the shared subqueries.
WITH trail_envelopes AS (
    SELECT * EXCLUDE (resource_count), (page_id, entry_index) AS fetch_seq, range(resource_count) AS resources
    FROM {{page_entries}}
)
SELECT
    timezone('UTC', event_time)::DATE AS event_date,
    count(*) AS added_events,
    sum(resource_count)::BIGINT AS added_resources
FROM {{first_deliveries}} ANTI JOIN audit_events USING (event_id, event_time)
GROUP BY ALL
