SELECT credential_source, identity_type, principal_id, event_name, event_source, mfa_authenticated, count(*) AS calls
FROM {{credential_sources}}
GROUP BY ALL
