SELECT
    CASE kind
        WHEN 'iamuser' THEN 'iam_user'
        WHEN 'assumedrole' THEN if(contains(client, 'mozilla'), 'console_human', 'role_application')
        WHEN 'awsservice' THEN 'aws_service'
        ELSE if(via IS NOT NULL, 'cross_service', identity_type)
    END AS actor_class,
    count(*) AS calls,
    round(1000 * calls / (SELECT count(*) FROM audit_events)) / 10 AS pct
FROM {{events}}
GROUP BY actor_class
