-- Forecast condition against observed condition over matched pairs of seven days.
WITH f AS (SELECT city, state, date_trunc('hour', forecast_hour::TIMESTAMP) AS hr, forecast_summary
           FROM forecast_comparison WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY),
o AS (SELECT city, state, date_trunc('hour', recorded_at::TIMESTAMP) AS hr, summary FROM current_weather),
g AS (SELECT forecast_summary, summary AS actual_summary, count(*) AS pairs
      FROM f JOIN o ON f.city = o.city AND f.state = o.state AND f.hr = o.hr GROUP BY ALL)
SELECT *, pairs::DOUBLE / sum(pairs) OVER (PARTITION BY forecast_summary) AS share FROM g
