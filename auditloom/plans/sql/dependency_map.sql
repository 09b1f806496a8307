WITH used AS (
    SELECT invoked_by AS caller_service, event_source AS target_service, event_name, op, count(*) AS uses
    FROM {{events}}
    WHERE event_name IS NOT NULL AND invoked_by IS NOT NULL
    GROUP BY ALL
)
SELECT
    caller_service, target_service,
    sum(uses)::BIGINT AS calls,
    string_agg(event_name, ', ' ORDER BY op, event_name) AS operation_list
FROM used
GROUP BY ALL
ORDER BY calls DESC, caller_service, target_service
LIMIT 25
