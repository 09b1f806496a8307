WITH days AS {{load_window}},
winners AS (
    SELECT DISTINCT ON (event_id, event_time) event_id, event_time, resource_count
    FROM {{deliveries}}
    WHERE fetch_date IN (SELECT day FROM days WHERE pending)
    ORDER BY fetch_seq
),
stored AS (
    SELECT event_time, 1 AS events, resource_count FROM winners ANTI JOIN audit_events USING (event_id, event_time)
    UNION ALL SELECT event_time, 1, 0 FROM audit_events
    UNION ALL SELECT event_time, 0, 1 FROM event_resources
)
SELECT
    day AS event_date,
    CASE WHEN pending THEN 'load' ELSE 'skip' END AS load_action,
    (SELECT count(*) FROM trail_envelopes WHERE pending AND timezone('UTC', envelope_time)::DATE = day) AS fetched,
    coalesce(sum(events), 0)::BIGINT AS stored_events,
    coalesce(sum(resource_count), 0)::BIGINT AS stored_resources
FROM days LEFT JOIN stored ON timezone('UTC', event_time)::DATE = day
GROUP BY day, pending
