WITH RECURSIVE issued AS (
    SELECT DISTINCT ON (issued_key) * FROM {{granted_assumptions}} ORDER BY event_time, event_id
),
chains(issued_key, chain_depth, origin_identity_id, origin_arn, origin_time) AS (
    SELECT issued_key, 1, identity_id, identity_arn, event_time
    FROM issued
    WHERE (access_key_id IN (SELECT issued_key FROM issued)) IS NOT TRUE
    UNION ALL
    SELECT issued.issued_key, chain_depth + 1, origin_identity_id, origin_arn, origin_time
    FROM chains JOIN issued ON issued.access_key_id = chains.issued_key
)
SELECT issued_key, event_time AS issued_at, chain_depth, origin_identity_id, origin_arn, origin_time
FROM issued LEFT JOIN chains USING (issued_key)
