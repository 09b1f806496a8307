SELECT
    given.event_id, given.event_time, given.identity_arn,
    CASE WHEN json_type(params, '$.roleArn') = 'VARCHAR' THEN given.role_arn END AS role_arn,
    issued_key,
    count(used.event_id) AS calls,
    count(DISTINCT used.event_source) AS services,
    count(used.error_code) AS errors,
    min(used.event_time) AS first_call,
    max(used.event_time) AS last_call
FROM {{granted_assumptions}} AS given
LEFT JOIN audit_events AS used ON used.access_key_id = issued_key AND used.event_time >= given.event_time
GROUP BY ALL
