SELECT
    event_id, event_time, event_name, event_source,
    CASE
        WHEN contains(client, 'aws-cli') THEN 'cli'
        WHEN contains(client, 'boto3') THEN 'boto3'
        WHEN contains(client, 'mozilla') THEN 'console'
    END AS client_class,
    user_agent, request_id
FROM {{events}}
WHERE op = 'listbuckets' AND utc > TIMESTAMP '2026-04-24 13:00:00'
ORDER BY event_time DESC, event_id
LIMIT 10
