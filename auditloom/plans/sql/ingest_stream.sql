SELECT event_id, event_time, event_name, event_source, user_name, resource_count FROM {{first_deliveries}}
