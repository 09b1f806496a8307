WITH taken AS (
    SELECT fetch_seq
    FROM {{checked_envelopes}}
    WHERE fetch_date IN (DATE '2026-04-29', DATE '2026-04-30')
    QUALIFY row_number() OVER (PARTITION BY fetch_date ORDER BY envelope_time DESC, fetch_seq) <= 500
)
SELECT DISTINCT ON (event_id, event_time) event_id, event_time, fetch_date, event_name, event_source, resource_count
FROM {{deliveries}}
WHERE fetch_seq IN (FROM taken)
ORDER BY fetch_seq
