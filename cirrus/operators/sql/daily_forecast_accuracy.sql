-- Daily forecast error and hit rate per location over 30 days.
WITH f AS (SELECT city, state, date_trunc('hour', forecast_hour::TIMESTAMP) AS hr, temperature_f, forecast_summary
           FROM forecast_comparison WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY),
o AS (SELECT city, state, date_trunc('hour', recorded_at::TIMESTAMP) AS hr, temperature_f, summary FROM current_weather WHERE temperature_f IS NOT NULL)
SELECT f.city, f.state, date_trunc('day', f.hr) AS day, count(*) AS pairs, avg(abs(f.temperature_f - o.temperature_f)::DOUBLE) AS avg_error,
       100.0 * count(*) FILTER (WHERE forecast_summary = summary) / count(*) AS accuracy_pct
FROM f JOIN o ON f.city = o.city AND f.state = o.state AND f.hr = o.hr GROUP BY ALL
