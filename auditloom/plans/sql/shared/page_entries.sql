WITH pages AS (
    SELECT page_id, try_cast(body AS JSON) AS page FROM lookup_pages WHERE json_type(page, '$.Events') = 'ARRAY'
),
entries AS (
    SELECT page_id, generate_subscripts(items, 1) - 1 AS entry_index, unnest(items) AS entry
    FROM (SELECT page_id, page -> '$.Events[*]' AS items FROM pages)
)
SELECT
    page_id,
    entry_index::INTEGER AS entry_index,
    entry ->> 'EventId' AS event_id,
    entry ->> 'EventName' AS event_name,
    entry ->> 'EventSource' AS event_source,
    entry ->> 'Username' AS user_name,
    entry ->> 'AccessKeyId' AS access_key_id,
    entry ->> 'ReadOnly' AS read_only,
    entry ->> 'Payload' AS payload,
    coalesce(json_array_length(entry, '$.Resources'), 0)::BIGINT AS resource_count,
    CASE
        WHEN regexp_full_match(moment, '-?\d+(\.\d+)?') THEN to_timestamp(floor(moment::DOUBLE))
        WHEN regexp_full_match(moment, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(regexp_replace(moment, '\.\d+', '') AS TIMESTAMPTZ)
    END AS envelope_time
FROM (SELECT *, entry ->> 'EventTime' AS moment FROM entries)
