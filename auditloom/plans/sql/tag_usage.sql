SELECT event_name, event_source, spec_tag_key, spec_tag_value, tag_key, tag_value, count(*) AS calls
FROM {{event_fields}}
WHERE event_name IS NOT NULL AND list_has_any(json_keys(params), ['tagSpecificationSet', 'tags'])
GROUP BY ALL
ORDER BY
    calls DESC, event_name, event_source,
    spec_tag_key NULLS FIRST, spec_tag_value NULLS FIRST, tag_key NULLS FIRST, tag_value NULLS FIRST
LIMIT 15
