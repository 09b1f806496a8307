WITH RECURSIVE in_role AS (FROM {{event_fields}} WHERE error_code IS NULL AND issuer_arn IS NOT NULL),
edges AS (
    SELECT DISTINCT issuer_arn AS held, role_arn AS assumed
    FROM in_role
    WHERE op ^@ 'assumerole' AND json_type(params, '$.roleArn') = 'VARCHAR'
),
paths(role_arn, hops, privileged_role_arn, next_role_arn) USING KEY (role_arn) AS (
    SELECT DISTINCT issuer_arn, 0, issuer_arn, NULL::VARCHAR
    FROM in_role
    WHERE src ^@ 'iam.' AND regexp_full_match(
        op,
        '(attach|detach|put|delete)(user|group|role)policy|(put|delete)(user|role)permissionsboundary|addusertogroup'
        || '|(create|update)loginprofile|(create|setdefault)policyversion|createaccesskey|updateassumerolepolicy'
    )
    UNION ALL
    SELECT held, min(hops) + 1, min(privileged_role_arn), min([privileged_role_arn, assumed])[2]
    FROM paths JOIN edges ON assumed = role_arn
    WHERE held NOT IN (SELECT role_arn FROM recurring.paths)
    GROUP BY held
)
SELECT * FROM paths
