SELECT
    * EXCLUDE (service_domain),
    round(1000 * write_calls / total_calls) / 10 AS write_pct,
    round(1000 * read_calls / total_calls) / 10 AS read_pct,
    round(1000 * action_calls / total_calls) / 10 AS action_pct
FROM {{service_classes}}
