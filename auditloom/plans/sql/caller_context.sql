WITH anchors AS (
    SELECT DISTINCT ON (request_id) request_id AS anchor_request_id, identity_id, event_time AS began
    FROM audit_events
    WHERE request_id IN (SELECT request_id FROM audit_events WHERE error_code IS NOT NULL)
    ORDER BY event_time, event_id
)
SELECT
    anchor_request_id, event_id, event_time,
    (epoch(event_time) - epoch(began))::BIGINT AS offset_seconds,
    event_name, event_source, ok_or_error AS outcome, request_id
FROM anchors JOIN {{events}} USING (identity_id)
WHERE event_name IS NOT NULL AND offset_seconds BETWEEN -5 AND 5
