WITH calls AS (
    SELECT
        *,
        regexp_extract(op, '^(create|put|update|delete|register|add|remove|modify|attach|detach)') AS write_verb,
        regexp_matches(op, '^(get|list|describe|query|scan|search|fetch|view)') AS is_read,
        regexp_matches(op, 'invoke|send|publish') AS is_dispatch
    FROM {{events}}
    WHERE event_name IS NOT NULL
)
SELECT
    event_source,
    count(*) AS total_calls,
    count(DISTINCT event_name) AS operations,
    count(*) FILTER (write_verb <> '') AS write_calls,
    count(*) FILTER (is_read) AS read_calls,
    count(*) FILTER (is_dispatch OR contains(op, 'process')) AS action_calls,
    CASE
        WHEN bool_and(write_verb IN ('', 'attach', 'detach')) THEN 'ReadOnly'
        WHEN read_calls = 0 THEN 'WriteOnly'
        WHEN bool_or(is_dispatch) THEN 'ActionBased'
        ELSE 'CRUD'
    END AS service_pattern,
    CASE
        WHEN bool_or(contains(op, 'invoke')) THEN 'Compute/Orchestration'
        WHEN regexp_matches(src, 's3|dynamodb|rds') THEN 'DataStorage'
        WHEN regexp_matches(src, 'sns|sqs|eventbridge') THEN 'Messaging'
        WHEN regexp_matches(src, 'iam|kms|secretsmanager') THEN 'Security'
        WHEN regexp_matches(src, 'cloudwatch|logs|xray') THEN 'Observability'
        WHEN regexp_matches(src, 'ec2|ecs|eks') THEN 'Compute'
        WHEN regexp_matches(src, 'cloudformation|terraform|cloudcontrol') THEN 'Infrastructure'
        ELSE 'Other'
    END AS service_domain
FROM calls
GROUP BY event_source, src
