SELECT
    identity_arn,
    count(*) AS calls,
    count(*) FILTER (list_has_any(names, ['NextToken', 'nextToken'])) AS paged_calls,
    count(*) FILTER (list_has_any(names, ['MaxResults', 'maxResults'])) AS limited_calls,
    round(1000 * count(*) FILTER (list_contains(names, 'NextToken')) / calls) / 10 AS paged_pct
FROM (SELECT *, json_keys(params) AS names FROM {{events}})
WHERE regexp_matches(op, '(?s)list|describe|query|scan|get.*page')
GROUP BY identity_arn
HAVING calls > 5
