SELECT
    span_request_id, event_id, event_time, event_source, event_name, request_parameters, http_status,
    CASE
        WHEN src ^@ 'apigateway.' THEN '1_entry'
        WHEN src ^@ 'lambda.' THEN '2_compute'
        WHEN src ^@ 'dynamodb.' THEN '3_storage'
        ELSE '4_other'
    END AS layer
FROM {{span_members}}
