WITH events AS {{event_fields}}
SELECT
    bucket_name,
    made.event_id AS create_event_id,
    made.event_time AS created_at,
    missed.event_id AS failure_event_id,
    missed.event_time AS failed_at,
    date_diff('second', made.utc, missed.utc) AS gap_seconds,
    missed.error_code
FROM events AS made JOIN events AS missed USING (bucket_name)
WHERE made.error_code IS NULL AND contains(made.op, 'create')
    AND missed.event_name IS NOT NULL AND regexp_matches(missed.err, 'notfound|nosuch')
    AND gap_seconds > 0 AND gap_seconds < 60
