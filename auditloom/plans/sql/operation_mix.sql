SELECT
    event_name,
    count(*) AS calls,
    round(1000 * calls / sum(calls) OVER ()) / 10 AS pct,
    CASE
        WHEN regexp_matches(op, '^(get|list)') THEN 'ConfigRead'
        WHEN regexp_matches(op, '^(create|update|put|delete)') THEN 'ConfigWrite'
        WHEN contains(op, 'invoke') THEN 'Execution'
        WHEN regexp_matches(op, 'permission|policy') THEN 'Security'
        WHEN contains(op, 'tag') THEN 'Tagging'
        ELSE 'Other'
    END AS category
FROM {{events}}
WHERE event_name IS NOT NULL AND src ^@ 'lambda.'
GROUP BY event_name, op
