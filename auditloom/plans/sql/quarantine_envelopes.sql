SELECT fetch_seq, event_id, status, reason, count(*) AS copies
FROM {{checked_envelopes}}
WHERE reason IS NOT NULL
GROUP BY ALL
