WITH value_links AS (
    FROM (
        SELECT event_name_id, source_id, region_id, user_agent_id, error_code_id, type_id, category_id FROM event_facts
        UNION ALL SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL
    )
    UNPIVOT INCLUDE NULLS (pointer FOR link IN (COLUMNS(*)))
)
SELECT
    'event_facts' AS table_name,
    link AS link_columns,
    'dimension_values' AS target_table,
    count(pointer) AS linking_rows,
    count(pointer) FILTER (pointer NOT IN (SELECT value_id FROM dimension_values)) AS dangling_rows
FROM value_links
GROUP BY link
UNION ALL
SELECT 'event_resources', 'event_id, event_time', 'audit_events', count(*), count(*) - count(event_source)
FROM event_resources LEFT JOIN audit_events USING (event_id, event_time)
UNION ALL
-- Only loads write this table, so a folder of plain tables has none.
SELECT 'fact_resources', 'event_id, event_time', 'event_facts', 0, 0
UNION ALL
SELECT 'audit_events', 'identity_id', 'identities', count(*), count(*) - count(identities.identity_id)
FROM audit_events LEFT JOIN identities USING (identity_id)
UNION ALL
SELECT 'event_facts', 'identity_id', 'identities', count(*), count(*) - count(identities.identity_id)
FROM event_facts LEFT JOIN identities USING (identity_id)
UNION ALL
SELECT 'event_facts', 'issuer_id', 'issuers', count(issuer_id), count(issuer_id) - count(issuers.issuer_id)
FROM event_facts LEFT JOIN issuers USING (issuer_id)
UNION ALL
SELECT 'identities', 'invoker_id', 'dimension_values', count(invoker_id), count(invoker_id) - count(value_id)
FROM identities LEFT JOIN dimension_values ON value_id = invoker_id
