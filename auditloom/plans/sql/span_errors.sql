SELECT
    span_request_id, event_id, event_time, event_source, event_name, error_code, error_message,
    function_name, table_name
FROM {{span_members}}
WHERE error_code IS NOT NULL
