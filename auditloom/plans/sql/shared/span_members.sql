-- Each gateway request with the named events of its span.
WITH spans AS (
    SELECT
        request_id AS span_request_id,
        min(event_time) AS began,
        max(event_time) AS ended,
        list(DISTINCT recipient_account_id) AS accounts
    FROM {{events}}
    WHERE request_id IS NOT NULL
    GROUP BY request_id
    HAVING bool_or(src ^@ 'apigateway.' AND regexp_matches(op, 'invoke|execute'))
),
members AS (
    SELECT span_request_id, event_id, event_time FROM spans JOIN audit_events ON request_id = span_request_id
    UNION
    SELECT span_request_id, event_id, event_time
    FROM (SELECT *, unnest(accounts) AS account FROM spans)
    JOIN audit_events ON recipient_account_id = account AND event_time BETWEEN began AND ended
)
SELECT * FROM members JOIN {{event_fields}} USING (event_id, event_time) WHERE event_name IS NOT NULL
