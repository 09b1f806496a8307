WITH calls AS (
    SELECT *, coalesce(issuer_arn, identity_arn, invoked_by, 'unknown') AS actor, (event_source, event_name) AS called
    FROM {{events}}
    WHERE event_name IS NOT NULL
),
training AS (FROM calls WHERE utc < TIMESTAMP '2026-04-21'),
counted AS (
    SELECT
        *,
        (SELECT count(*) FROM training WHERE actor = scored.actor) AS by_actor,
        (SELECT count(*) FROM training WHERE called = scored.called) AS by_anyone,
        (SELECT count(*) FROM training WHERE actor = scored.actor AND called = scored.called) AS together,
        (SELECT count(*) + count(DISTINCT called) + 1 FROM training) AS total
    FROM calls AS scored
    WHERE utc >= TIMESTAMP '2026-04-21'
)
SELECT
    event_id, event_time, actor, event_source, event_name,
    -log2((together + (by_anyone + 1) / total) / (by_actor + 1)) AS surprise,
    together = 0 AS first_use
FROM counted
