SELECT event_source, event_name, queue_url, topic_arn, message_text, invoked_by, count(*) AS calls
FROM {{event_fields}}
WHERE event_name IS NOT NULL AND regexp_matches(src, '^(sns|sqs)\.')
GROUP BY event_source, event_name, queue_url, topic_arn, message_text, invoked_by
ORDER BY
    lower(event_source), calls DESC, event_source, event_name,
    queue_url NULLS FIRST, topic_arn NULLS FIRST, message_text NULLS FIRST, invoked_by NULLS FIRST
LIMIT 20
