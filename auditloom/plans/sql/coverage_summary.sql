SELECT
    count(*) AS total_events,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    count(DISTINCT event_source) AS services,
    count(DISTINCT event_name) AS operations,
    (max(utc)::DATE - min(utc)::DATE)::INTEGER AS days_covered
FROM {{events}}
