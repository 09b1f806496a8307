WITH failures AS (
    SELECT DISTINCT ON (request_id) * FROM {{events}}
    WHERE request_id IS NOT NULL AND error_code IS NOT NULL
    ORDER BY event_time, event_id
),
sizes AS (SELECT request_id, count(*) AS calls, count(error_code) AS errors FROM audit_events GROUP BY ALL)
SELECT
    request_id, event_time AS failed_at, event_name, event_source, error_code, identity_arn, issuer_name,
    CASE
        WHEN regexp_matches(err, '^(accessdenied|unauthorized|forbidden)') THEN 'authorization'
        WHEN regexp_matches(err, 'signature|expiredtoken') THEN 'authentication'
        ELSE 'service'
    END AS error_class,
    calls, errors,
    (
        SELECT count(*) FROM audit_events AS earlier
        WHERE earlier.identity_id = failures.identity_id
            AND earlier.error_code IS NULL
            AND earlier.event_time < failures.event_time
    ) AS prior_successes
FROM failures JOIN sizes USING (request_id)
