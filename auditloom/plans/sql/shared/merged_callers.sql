-- Each caller once: its stored row with the lowest id, else its first delivery.
WITH sightings AS (
    SELECT
        principal_id, identity_arn, access_key_id, identity_type, identity_account, value_text AS invoked_by, user_name,
        identity_id AS stored_id, NULL AS fetch_seq
    FROM identities LEFT JOIN dimension_values ON value_id = invoker_id
    UNION ALL
    SELECT
        principal_id, identity_arn, access_key_id, identity_type, identity_account, invoked_by, user_name,
        NULL, fetch_seq
    FROM {{deliveries}}
)
SELECT DISTINCT ON (principal_id, identity_arn, access_key_id, origin)
    *,
    if(coalesce(principal_id, identity_arn, access_key_id) IS NULL, [identity_type, identity_account, invoked_by], [])
        AS origin
FROM sightings
ORDER BY stored_id NULLS LAST, fetch_seq
