WITH uses AS (
    SELECT
        *,
        CASE
            WHEN error_code IS NULL THEN 'allowed'
            WHEN regexp_matches(err, '(^|[.:#])(accessdenied|unauthorized|forbidden)[^.:#]*$') THEN 'denied'
            ELSE 'failed'
        END AS outcome,
        row_number() OVER (PARTITION BY issuer_arn, event_source, event_name, outcome) = 1 AS listed
    FROM {{events}}
    WHERE issuer_arn IS NOT NULL AND event_name IS NOT NULL
)
SELECT
    issuer_arn AS role_arn,
    event_source,
    count(*) AS calls,
    string_agg(event_name, ',' ORDER BY op, event_name) FILTER (listed AND outcome = 'allowed') AS allowed_operations,
    string_agg(event_name, ',' ORDER BY op, event_name) FILTER (listed AND outcome = 'denied') AS denied_operations,
    string_agg(event_name, ',' ORDER BY op, event_name) FILTER (listed AND outcome = 'failed') AS failed_operations,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM uses
GROUP BY ALL
