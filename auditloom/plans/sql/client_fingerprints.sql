SELECT
    CASE
        WHEN client IS NULL THEN 'no_agent'
        WHEN contains(client, 'aws-cli') THEN 'cli'
        WHEN contains(client, 'boto3') THEN 'boto3'
        WHEN contains(client, 'console') THEN if(contains(client, 'mozilla'), 'web_console', 'other_console')
        WHEN contains(client, 'terraform') THEN 'terraform'
        WHEN contains(client, 'pulumi') THEN 'pulumi'
        WHEN contains(client, 'kops') THEN 'kops'
        WHEN contains(client, 'eksctl') THEN 'eksctl'
        WHEN contains(client, 'cloudformation') THEN 'cloudformation'
        WHEN contains(client, 'awsservice') OR client ^@ 'autoscaling.' THEN 'aws_service'
        WHEN contains(client, 'botocore') THEN 'botocore'
        WHEN contains(client, 'aws-sdk-') THEN 'other_sdk'
        ELSE user_agent[:50]
    END AS client_class,
    count(*) AS calls,
    count(DISTINCT event_source) AS services,
    round(1000 * count(*) FILTER (read_only) / calls) / 10 AS read_pct
FROM {{events}}
GROUP BY client_class
