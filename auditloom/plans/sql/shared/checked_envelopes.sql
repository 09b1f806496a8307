-- Every envelope with its parsed payload, its event time and the reason to reject it, if any.
SELECT
    *,
    timezone('UTC', envelope_time)::DATE AS fetch_date,
    try_cast(coalesce(nullif(payload, ''), '{}') AS JSON) AS body,
    body ->> '$.eventTime' AS time_text,
    CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN try_cast(regexp_replace(time_text, '\.\d+', '') AS TIMESTAMPTZ)
    END AS event_time,
    CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed_payload'
        WHEN coalesce(event_id, '') = '' THEN 'missing_event_id'
        WHEN coalesce(time_text, '') = '' THEN 'missing_event_time'
        WHEN coalesce(event_source, '') = '' THEN 'missing_event_source'
        WHEN event_time IS NULL THEN 'bad_event_time'
    END AS reason,
    CASE
        WHEN reason IS NULL THEN 'processed'
        WHEN reason IN ('malformed_payload', 'bad_event_time') THEN 'failed'
        ELSE 'skipped'
    END AS status
FROM trail_envelopes
