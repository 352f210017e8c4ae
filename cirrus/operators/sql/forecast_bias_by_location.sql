-- Signed and absolute mean forecast error per location over seven days.
WITH f AS (SELECT city, state, date_trunc('hour', forecast_hour::TIMESTAMP) AS hr, temperature_f
           FROM forecast_comparison WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY),
o AS (SELECT city, state, date_trunc('hour', recorded_at::TIMESTAMP) AS hr, temperature_f FROM current_weather WHERE temperature_f IS NOT NULL)
SELECT f.city, f.state, count(*) AS pairs, avg((f.temperature_f - o.temperature_f)::DOUBLE) AS bias,
       avg(abs(f.temperature_f - o.temperature_f)::DOUBLE) AS mean_abs_error
FROM f JOIN o ON f.city = o.city AND f.state = o.state AND f.hr = o.hr GROUP BY ALL
