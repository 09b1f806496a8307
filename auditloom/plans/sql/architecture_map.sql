WITH hops AS (
    SELECT
        *,
        lag(event_source) OVER steps AS from_service,
        epoch_ms(utc) - lag(epoch_ms(utc)) OVER steps AS elapsed
    FROM {{events}}
    WHERE event_name IS NOT NULL AND request_id IS NOT NULL
    WINDOW steps AS (PARTITION BY request_id ORDER BY event_time, event_id)
    QUALIFY bool_or(src ^@ 'apigateway.' AND regexp_matches(op, 'invoke|execute')) OVER (PARTITION BY request_id)
)
SELECT
    recipient_account_id, from_service, event_source AS to_service,
    count(*) AS hops,
    count(DISTINCT request_id) AS requests,
    count(error_code) AS errors,
    count(DISTINCT issuer_arn) AS roles,
    sum(elapsed)::BIGINT AS total_ms,
    max(elapsed) AS max_ms
FROM hops
WHERE from_service IS NOT NULL
GROUP BY ALL
