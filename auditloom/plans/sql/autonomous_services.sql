WITH used AS (
    SELECT event_source, event_name, op, count(*) AS uses
    FROM {{events}}
    WHERE event_name IS NOT NULL AND (kind = 'awsservice' OR via IS NOT NULL)
    GROUP BY ALL
)
SELECT
    event_source,
    sum(uses)::BIGINT AS calls,
    count(*) AS operations,
    string_agg(event_name, ', ' ORDER BY op, event_name) AS operation_list
FROM used
GROUP BY ALL
ORDER BY calls DESC, event_source
LIMIT 15
