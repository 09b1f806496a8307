SELECT
    CASE WHEN json_type(tls) = 'OBJECT' AND len(json_keys(tls)) > 0
        THEN coalesce(tls ->> 'tlsVersion', 'unknown') || ':' || coalesce(tls ->> 'cipherSuite', 'unknown')
    END AS fingerprint,
    count(*) AS calls,
    count(DISTINCT identity_id) AS callers
FROM (SELECT identity_id, try_cast(tls_details AS JSON) AS tls FROM audit_events)
GROUP BY ALL
