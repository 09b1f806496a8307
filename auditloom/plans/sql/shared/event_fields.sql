-- Events with fields of their JSON as text; a JSON null is the text 'null'.
SELECT
    *,
    coalesce(params ->> '$.roleArn', (params -> '$.roleArn')::VARCHAR) AS role_arn,
    coalesce(params ->> '$.policyArn', (params -> '$.policyArn')::VARCHAR) AS policy_arn,
    coalesce(params ->> '$.roleSessionName', (params -> '$.roleSessionName')::VARCHAR) AS session_name,
    coalesce(
        params ->> '$.instancesSet.items[0].instanceId',
        (params -> '$.instancesSet.items[0].instanceId')::VARCHAR
    ) AS instance_id,
    coalesce(params ->> '$.includeAllInstances', (params -> '$.includeAllInstances')::VARCHAR) AS all_instances,
    coalesce(params ->> '$.instanceType', (params -> '$.instanceType')::VARCHAR) AS instance_type,
    coalesce(params ->> '$.resource', (params -> '$.resource')::VARCHAR) AS api_resource,
    coalesce(params ->> '$.httpMethod', (params -> '$.httpMethod')::VARCHAR) AS http_method,
    coalesce(params ->> '$.stage', (params -> '$.stage')::VARCHAR) AS stage,
    coalesce(params ->> '$.functionName', (params -> '$.functionName')::VARCHAR) AS function_name,
    coalesce(params ->> '$.tableName', (params -> '$.tableName')::VARCHAR) AS table_name,
    coalesce(params ->> '$.Key', (params -> '$.Key')::VARCHAR) AS item_key,
    coalesce(params ->> '$.bucketName', (params -> '$.bucketName')::VARCHAR) AS bucket_name,
    coalesce(params ->> '$.repositoryName', (params -> '$.repositoryName')::VARCHAR) AS repository_name,
    coalesce(params ->> '$.clientToken', (params -> '$.clientToken')::VARCHAR) AS client_token,
    coalesce(params ->> '$.QueueUrl', (params -> '$.QueueUrl')::VARCHAR) AS queue_url,
    coalesce(params ->> '$.TopicArn', (params -> '$.TopicArn')::VARCHAR) AS topic_arn,
    coalesce(params ->> '$.Message', (params -> '$.Message')::VARCHAR) AS message_text,
    coalesce(params ->> '$.tags[0].key', (params -> '$.tags[0].key')::VARCHAR) AS tag_key,
    coalesce(params ->> '$.tags[0].value', (params -> '$.tags[0].value')::VARCHAR) AS tag_value,
    coalesce(
        params ->> '$.tagSpecificationSet.items[0].tags[0].key',
        (params -> '$.tagSpecificationSet.items[0].tags[0].key')::VARCHAR
    ) AS spec_tag_key,
    coalesce(
        params ->> '$.tagSpecificationSet.items[0].tags[0].value',
        (params -> '$.tagSpecificationSet.items[0].tags[0].value')::VARCHAR
    ) AS spec_tag_value,
    coalesce(
        response ->> '$.credentials.accessKeyId',
        (response -> '$.credentials.accessKeyId')::VARCHAR
    ) AS issued_key,
    coalesce(response ->> '$.credentials.expiration', (response -> '$.credentials.expiration')::VARCHAR) AS expiration,
    coalesce(response ->> '$.credentials.sessionToken', (response -> '$.credentials.sessionToken')::VARCHAR) AS token,
    coalesce(response ->> '$.sourceIdentity', (response -> '$.sourceIdentity')::VARCHAR) AS source_identity,
    coalesce(response ->> '$.statusCode', (response -> '$.statusCode')::VARCHAR) AS http_status
FROM {{events}}
