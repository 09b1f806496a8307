SELECT event_id, event_time, identity_arn, identity_account, recipient_account_id, event_name, event_source
FROM audit_events
WHERE event_name IS NOT NULL AND identity_account <> recipient_account_id
ORDER BY event_time DESC, event_id
LIMIT 10
