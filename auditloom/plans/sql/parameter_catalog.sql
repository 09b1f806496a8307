WITH passed AS (
    SELECT
        event_source, event_name,
        count(*) OVER (PARTITION BY event_source, event_name) AS all_calls,
        list_distinct(json_keys(params)) AS names
    FROM {{events}}
    WHERE event_name IS NOT NULL
)
SELECT event_source, event_name, parameter_name, count(*) AS calls, round(1000 * calls / all_calls) / 10 AS pct
FROM (SELECT *, unnest(names) AS parameter_name FROM passed)
GROUP BY event_source, event_name, parameter_name, all_calls
