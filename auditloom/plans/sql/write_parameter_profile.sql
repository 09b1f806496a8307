SELECT
    event_name, event_source, instance_type, bucket_name, function_name, repository_name,
    coalesce(sorted ->> '$.tagSpecificationSet', (sorted -> '$.tagSpecificationSet')::VARCHAR) AS tag_specification,
    count(*) AS calls
FROM (SELECT *, json_normalize(params)::JSON AS sorted FROM {{event_fields}})
WHERE NOT read_only AND event_name IS NOT NULL AND request_parameters IS NOT NULL
GROUP BY ALL
HAVING calls > 1
ORDER BY
    calls DESC, event_name, event_source, instance_type NULLS FIRST, bucket_name NULLS FIRST,
    function_name NULLS FIRST, repository_name NULLS FIRST, tag_specification NULLS FIRST
LIMIT 20
