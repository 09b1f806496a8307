SELECT event_id, event_time, identity_arn, source_ip, instance_type, hour_of_day, reasons
FROM {{launch_verdicts}}
WHERE verdict = 'violation'
