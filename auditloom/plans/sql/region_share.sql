SELECT
    event_source, region,
    count(*) AS calls,
    round(1000 * calls / sum(calls) OVER (PARTITION BY event_source)) / 10 AS pct
FROM {{events}}
WHERE region IS NOT NULL AND regexp_matches(src, '^(iam|cloudfront|route53|s3|organizations)\.')
GROUP BY event_source, region
