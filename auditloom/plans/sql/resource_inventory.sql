WITH mentions AS (
    SELECT DISTINCT resource_type, resource_name, event_id, event_time, identity_arn, op,
        lower(string_split(resource_type, '::')[-1]) AS resource_kind
    FROM event_resources JOIN {{events}} USING (event_id, event_time)
    WHERE error_code IS NULL AND resource_type IS NOT NULL AND resource_name IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY event_id, event_time, resource_type ORDER BY resource_name ^@ 'arn:' DESC) = 1
),
turns AS (
    SELECT *, op ^@ 'create' AS creates
    FROM mentions
    WHERE op IN ('create' || resource_kind, 'delete' || resource_kind)
    QUALIFY op IS DISTINCT FROM lag(op) OVER (PARTITION BY resource_type, resource_name ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *, (row_number() OVER in_order + 2 - (first(creates) OVER in_order)::INT) // 2 AS life
    FROM turns
    WINDOW in_order AS (PARTITION BY resource_type, resource_name ORDER BY event_time, event_id)
)
SELECT
    resource_type, resource_name, life,
    min(event_time) FILTER (creates) AS created_at,
    min(identity_arn) FILTER (creates) AS created_by,
    min(event_time) FILTER (NOT creates) AS deleted_at,
    min(identity_arn) FILTER (NOT creates) AS deleted_by,
    deleted_at IS NULL AS alive
FROM numbered
GROUP BY resource_type, resource_name, life
