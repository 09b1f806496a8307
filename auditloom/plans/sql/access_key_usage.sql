SELECT
    user_name, identity_arn, access_key_id,
    count(*) AS calls,
    count(DISTINCT event_source) AS services,
    array_to_string([pair[2] FOR pair IN list_sort(list(DISTINCT [src, event_source]))], ',') AS service_list,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM {{events}}
WHERE kind = 'iamuser' AND access_key_id IS NOT NULL
GROUP BY user_name, identity_arn, access_key_id
