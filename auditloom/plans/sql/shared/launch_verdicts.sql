WITH launches AS (
    SELECT
        *,
        instance_type IN ('t3.micro', 't3.small') AS type_ok,
        source_ip ^@ '192.168.' AS address_ok,
        hour(utc) BETWEEN 9 AND 18 AS hour_ok
    FROM {{event_fields}}
    WHERE op = 'runinstances'
)
SELECT
    event_id, event_time, identity_arn, source_ip, instance_type,
    spec_tag_key AS tag_key,
    spec_tag_value AS tag_value,
    hour(utc)::INTEGER AS hour_of_day,
    dayname(utc) AS day_name,
    CASE
        WHEN NOT type_ok OR NOT address_ok OR NOT hour_ok THEN 'violation'
        WHEN type_ok AND address_ok AND in_office_hours THEN 'compliant'
        ELSE 'undecided'
    END AS verdict,
    nullif(
        concat_ws(
            '; ',
            CASE WHEN NOT type_ok THEN 'instance_type' END,
            CASE WHEN NOT address_ok THEN 'source_ip' END,
            CASE WHEN NOT hour_ok THEN 'hours' END
        ),
        ''
    ) AS reasons
FROM launches
