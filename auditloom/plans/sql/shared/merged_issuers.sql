-- Each issuing role once: its stored row with the lowest id, else its first delivery.
WITH sightings AS (
    SELECT
        issuer_principal_id, issuer_arn, issuer_type, issuer_name, issuer_account,
        issuer_id AS stored_id, NULL AS fetch_seq
    FROM issuers
    UNION ALL
    SELECT issuer_principal_id, issuer_arn, issuer_type, issuer_name, issuer_account, NULL, fetch_seq
    FROM {{deliveries}}
    WHERE issuer IS NOT NULL
)
SELECT DISTINCT ON (issuer_principal_id, issuer_arn) * FROM sightings ORDER BY stored_id NULLS LAST, fetch_seq
