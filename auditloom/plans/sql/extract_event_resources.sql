WITH winners AS {{first_deliveries}},
listed AS (
    SELECT event_id, event_time, generate_subscripts(resources, 1) AS place, unnest(resources) AS entry FROM winners
),
embedded AS (
    SELECT
        event_id, event_time,
        coalesce(len(resources), 0) + generate_subscripts(items, 1) AS place,
        unnest(items) AS entry
    FROM (SELECT *, body -> '$.resources[*]' AS items FROM winners)
)
SELECT
    event_id, event_time,
    (place - 1)::INTEGER AS resource_index,
    nullif(entry.resource_type, '') AS resource_type,
    nullif(entry.resource_name, '') AS resource_name,
    NULL::VARCHAR AS account_id
FROM listed
UNION ALL
SELECT
    event_id, event_time,
    (place - 1)::INTEGER,
    coalesce(nullif(entry ->> 'ResourceType', ''), entry ->> 'type'),
    coalesce(nullif(entry ->> 'ResourceName', ''), entry ->> 'ARN'),
    entry ->> 'accountId'
FROM embedded
