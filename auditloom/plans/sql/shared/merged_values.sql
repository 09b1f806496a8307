-- Each value once, stored or offered, with its lowest stored id.
WITH offered AS (
    SELECT event_name, event_source, region, user_agent, error_code, event_type, event_category, invoked_by AS invoker
    FROM {{deliveries}}
),
sightings AS (
    SELECT dimension, value_text, value_id FROM dimension_values
    UNION ALL
    SELECT dimension, value_text, NULL FROM (UNPIVOT offered ON COLUMNS(*) INTO NAME dimension VALUE value_text)
)
SELECT dimension, value_text, min(value_id) AS stored_id FROM sightings GROUP BY ALL
