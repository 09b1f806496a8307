SELECT
    event_name, client_token,
    count(*) AS calls,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    if(bool_and(error_code IS NULL), 'all_ok', 'some_failed') AS outcome
FROM {{event_fields}}
WHERE event_name IS NOT NULL AND client_token IS NOT NULL
GROUP BY event_name, client_token
HAVING calls > 1
ORDER BY calls DESC, event_name, client_token
LIMIT 15
