SELECT * EXCLUDE (identity_id, issuer_principal_id, issuer_account, include_all_instances)
FROM audit_events
WHERE event_name IS NOT NULL AND region IS NOT NULL
