WITH daily AS (SELECT event_source, utc::DATE AS event_date, count(*) AS calls FROM {{events}} GROUP BY ALL),
filled AS (
    SELECT event_source, event_date, coalesce(calls, 0) AS calls
    FROM (SELECT DISTINCT event_source, unnest((SELECT list(DISTINCT event_date) FROM daily)) AS event_date FROM daily)
    LEFT JOIN daily USING (event_source, event_date)
),
centred AS (SELECT *, median(calls) OVER (PARTITION BY event_source) AS median_calls FROM filled),
scaled AS (
    SELECT *, greatest(median(abs(calls - median_calls)) OVER (PARTITION BY event_source), 1) AS spread FROM centred
)
SELECT *, (calls - median_calls) / spread AS score, score NOT BETWEEN -5 AND 5 AS is_anomaly FROM scaled
