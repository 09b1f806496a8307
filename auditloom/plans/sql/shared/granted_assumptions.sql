SELECT * FROM {{event_fields}}
WHERE error_code IS NULL AND op ^@ 'assumerole' AND json_type(response, '$.credentials.accessKeyId') = 'VARCHAR'
