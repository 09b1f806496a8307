SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start,
    event_source,
    count(*) AS calls,
    count(*) FILTER ((read_only IN ('true', 'True', 'TRUE')) IS NOT TRUE) AS write_calls,
    count(error_code) AS errors
FROM {{first_deliveries}}
GROUP BY ALL
