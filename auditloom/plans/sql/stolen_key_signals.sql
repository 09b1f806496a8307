WITH uses AS (FROM {{events}} WHERE access_key_id <> '' AND source_ip <> '' AND invoked_by IS NULL),
homes AS (
    SELECT access_key_id, source_ip AS usual_ip
    FROM uses
    GROUP BY access_key_id, source_ip
    QUALIFY row_number() OVER (
        PARTITION BY access_key_id ORDER BY count(DISTINCT utc::DATE) DESC, min(event_time), source_ip
    ) = 1
),
away AS (
    SELECT *, EXISTS (
        FROM uses home
        WHERE home.access_key_id = call.access_key_id AND home.source_ip = usual_ip
            AND abs(epoch(home.event_time) - epoch(call.event_time)) <= 3600
    ) AS is_concurrent
    FROM uses call JOIN homes USING (access_key_id)
    WHERE source_ip <> usual_ip
)
SELECT
    access_key_id, source_ip, usual_ip,
    count(*) AS calls,
    count(*) FILTER (NOT read_only) AS writes,
    count(error_code) AS errors,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    count(*) FILTER (is_concurrent) AS concurrent_calls,
    count(*) OVER (PARTITION BY source_ip) AS keys_at_address
FROM away
GROUP BY access_key_id, source_ip, usual_ip
