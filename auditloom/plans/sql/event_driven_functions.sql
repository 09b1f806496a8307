SELECT
    recipient_account_id, invoked_by, function_name,
    count(*) AS calls,
    count(error_code) AS errors,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM {{event_fields}}
WHERE src ^@ 'lambda.' AND regexp_matches(via, '^(events|sns)\.')
GROUP BY ALL
