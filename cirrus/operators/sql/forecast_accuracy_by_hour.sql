-- Forecast error by local hour of the forecast across all locations over 14 days.
WITH f AS (SELECT city, state, date_trunc('hour', forecast_hour::TIMESTAMP) AS hr, temperature_f
           FROM forecast_comparison WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 14 DAY),
o AS (SELECT city, state, date_trunc('hour', recorded_at::TIMESTAMP) AS hr, temperature_f FROM current_weather
      WHERE temperature_f IS NOT NULL),
p AS (SELECT hour(f.hr) AS hour_of_day, abs(f.temperature_f - o.temperature_f) AS err,
             CAST(abs(f.temperature_f - o.temperature_f) * 100 AS HUGEINT) AS e
      FROM f JOIN o ON f.city = o.city AND f.state = o.state AND f.hr = o.hr)
SELECT hour_of_day::INT AS hour_of_day, count(*) AS forecast_count,
       ((2 * sum(e) + count(*)) // (2 * count(*))) / 100.0 AS avg_error_f, round(stddev_samp(err::DOUBLE), 2) AS error_stddev
FROM p GROUP BY ALL
