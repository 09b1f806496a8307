SELECT
    *,
    (lower(event_name) ^@ 'assumerole' AND contains(lower(identity_arn), 'debugrole')) IS TRUE AS is_assumption,
    contains(lower(principal_id), 'debug-session') IS TRUE AS in_session
FROM {{enriched}}
WHERE event_time > TIMESTAMPTZ '2026-04-24 14:00:00+00' AND (is_assumption OR in_session)
