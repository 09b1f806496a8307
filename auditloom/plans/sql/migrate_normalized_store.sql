WITH texts AS (SELECT map(list(value_id), list(value_text)) AS text_of FROM dimension_values),
everything AS (
    SELECT event_time, 'stored' AS status, event_source, event_name, error_code, identity_arn, issuer_arn
    FROM audit_events
    UNION ALL
    SELECT
        event_time,
        CASE
            WHEN EXISTS (FROM audit_events flat WHERE (flat.event_id, flat.event_time) = (fact.event_id, fact.event_time))
                THEN 'known'
            WHEN text_of[source_id] IS NULL THEN 'rejected'
            ELSE 'migrated'
        END,
        text_of[source_id], text_of[event_name_id], text_of[error_code_id], identity_arn, issuer_arn
    FROM (SELECT *, (FROM texts) AS text_of FROM event_facts) fact
    LEFT JOIN identities USING (identity_id)
    LEFT JOIN issuers USING (issuer_id)
)
SELECT
    timezone('UTC', event_time)::DATE AS event_date,
    count(*) FILTER (status = 'known') AS known,
    count(*) FILTER (status = 'rejected') AS rejected,
    count(*) FILTER (status = 'migrated') AS migrated,
    count(*) FILTER (is_flat) AS stored_events,
    count(error_code) FILTER (is_flat) AS errors,
    count(DISTINCT event_source) FILTER (is_flat) AS services,
    count(DISTINCT event_name) FILTER (is_flat) AS operations,
    count(DISTINCT identity_arn) FILTER (is_flat) AS callers,
    count(DISTINCT issuer_arn) FILTER (is_flat) AS roles
FROM (SELECT *, status IN ('stored', 'migrated') AS is_flat FROM everything)
GROUP BY ALL
