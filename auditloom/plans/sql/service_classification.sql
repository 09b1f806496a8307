SELECT * FROM {{service_classes}}
