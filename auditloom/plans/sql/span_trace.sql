SELECT
    span_request_id, event_id, event_time,
    epoch_ms(utc) - min(epoch_ms(utc)) OVER (PARTITION BY span_request_id) AS offset_ms,
    event_source, event_name, identity_type, issuer_name,
    coalesce(error_code, 'OK') AS outcome,
    function_name, table_name, item_key, source_ip
FROM {{span_members}}
