-- Per-location forecast error and hit rate over seven days, at least one pair.
WITH f AS (SELECT city, state, date_trunc('hour', forecast_hour::TIMESTAMP) AS hr, temperature_f, forecast_summary
           FROM forecast_comparison WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY),
o AS (SELECT city, state, date_trunc('hour', recorded_at::TIMESTAMP) AS hr, temperature_f, summary FROM current_weather
      WHERE temperature_f IS NOT NULL),
p AS (SELECT f.city, f.state, CAST(abs(f.temperature_f - o.temperature_f) * 100 AS HUGEINT) AS e,
             (f.forecast_summary = o.summary)::INT AS hit
      FROM f JOIN o ON f.city = o.city AND f.state = o.state AND f.hr = o.hr),
g AS (SELECT city, state, count(*) AS n, sum(e) AS s, max(e) AS mx, sum(hit) AS hits FROM p GROUP BY ALL)
SELECT city, state, n AS total_forecasts, ((2 * s + n) // (2 * n)) / 100.0 AS avg_temp_error_f,
       mx / 100.0 AS max_temp_error_f, ((2 * hits * 10000 + n) // (2 * n)) / 100.0 AS condition_accuracy_pct
FROM g WHERE n >= 1
