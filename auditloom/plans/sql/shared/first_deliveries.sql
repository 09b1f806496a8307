SELECT DISTINCT ON (event_id, event_time) * FROM {{deliveries}} ORDER BY fetch_seq
