-- The days of the default daily load, and whether each is still to be loaded.
SELECT
    DATE '2026-04-30' - back::INTEGER AS day,
    day NOT IN (SELECT ingested_date FROM ingestion_log) AS pending
FROM range(8) AS days(back)
