SELECT
    began::DATE AS calendar_date,
    hour(began)::INTEGER AS hour_of_day,
    year(began)::INTEGER AS year_num,
    month(began)::INTEGER AS month_num,
    day(began)::INTEGER AS day_num,
    (dayofweek(began) + 1)::INTEGER AS day_of_week,
    dayname(began) AS day_name,
    monthname(began) AS month_name,
    weekofyear(began)::INTEGER AS week_of_year,
    isodow(began) > 5 AS is_weekend,
    isodow(began) <= 5 AND hour(began) BETWEEN 9 AND 18 AS is_business_hours,
    ['early', 'morning', 'afternoon', 'night'][hour(began) // 6 + 1] AS hour_block,
    count(event_id) AS calls,
    count(*) FILTER (NOT read_only) AS write_calls
FROM range(TIMESTAMP '2026-04-01', TIMESTAMP '2026-05-01', INTERVAL 1 HOUR) AS hours(began)
LEFT JOIN {{events}} ON date_trunc('hour', utc) = began
GROUP BY began
