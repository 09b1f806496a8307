WITH events AS {{events}}
SELECT
    cause.event_id, cause.event_time, recipient_account_id, cause.event_name, cause.identity_arn,
    count(*) AS follow_calls,
    count(DISTINCT effect.event_source) AS services,
    max(effect.event_time) AS last_seen
FROM events AS cause JOIN events AS effect USING (recipient_account_id)
WHERE cause.src ^@ 'cloudformation.' AND NOT cause.read_only
    AND effect.via ^@ 'cloudformation.'
    AND date_diff('second', cause.utc, effect.utc) BETWEEN 0 AND 600
    AND (effect.event_id <> cause.event_id OR effect.event_time <> cause.event_time)
GROUP BY ALL
HAVING follow_calls >= 20
