-- Share of each location's forecasts of seven days with an observation in their hour.
WITH f AS (SELECT city, state, date_trunc('hour', forecast_hour::TIMESTAMP) AS hr
           FROM forecast_comparison WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY),
o AS (SELECT DISTINCT city, state, date_trunc('hour', recorded_at::TIMESTAMP) AS hr FROM current_weather)
SELECT f.city, f.state, count(*) AS forecasts, count(o.hr) AS matched, count(o.hr)::DOUBLE / count(*) AS coverage
FROM f LEFT JOIN o ON f.city = o.city AND f.state = o.state AND f.hr = o.hr GROUP BY ALL
