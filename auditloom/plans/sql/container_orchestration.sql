SELECT
    recipient_account_id, invoked_by,
    count(*) FILTER (src ^@ 'ec2.') AS compute_calls,
    count(*) FILTER (src ^@ 'iam.' AND op = 'passrole') AS pass_role_calls,
    count(*) AS calls,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM {{events}}
WHERE regexp_matches(via, '^(eks|ecs)\.')
GROUP BY ALL
HAVING compute_calls > 0 AND pass_role_calls > 0
