SELECT * FROM {{enriched}}
WHERE event_time > TIMESTAMPTZ '2026-04-24 14:00:00+00' AND contains(lower(principal_id), 'debug-session')
