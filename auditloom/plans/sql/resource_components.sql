WITH RECURSIVE links AS (
    SELECT DISTINCT one.resource_name AS here, other.resource_name AS there
    FROM event_resources AS one JOIN event_resources AS other USING (event_id, event_time)
    WHERE here IS NOT NULL AND there IS NOT NULL
),
reached(origin, resource_name) AS (
    -- Only a name that is the least among its neighbours can be the least of its component.
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION
    SELECT origin, there FROM reached JOIN links ON here = resource_name WHERE there > origin
)
SELECT resource_name, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY resource_name
