-- Forecast accuracy per location over the upserted forecast and observation tables, no lookback.
WITH {observation_messages}, {forecast_messages},
obs_table AS (
  SELECT event_id,
    arg_min(city, ("timestamp", "partition", "offset")) AS city, arg_min(state, ("timestamp", "partition", "offset")) AS state,
    arg_max(r_temperature_f, ("timestamp", "partition", "offset")) AS temperature_f,
    arg_max(humidity, ("timestamp", "partition", "offset")) AS humidity,
    arg_max(summary, ("timestamp", "partition", "offset")) AS summary,
    arg_max(recorded_at, ("timestamp", "partition", "offset")) AS recorded_at,
    max(("timestamp", "partition", "offset")) AS last_seq
  FROM obs_validated WHERE reason IS NULL GROUP BY event_id),
fc_table AS (SELECT city, state, "current_time", forecast_hour,
               arg_max(r_temperature_f, ("timestamp", "partition", "offset")) AS temperature_f,
               arg_max(forecast_summary, ("timestamp", "partition", "offset")) AS forecast_summary
             FROM fc_validated WHERE reason IS NULL GROUP BY city, state, "current_time", forecast_hour),
p AS (SELECT f.city, f.state, CAST(abs(f.temperature_f - o.temperature_f) * 100 AS HUGEINT) AS e,
             (f.forecast_summary = o.summary)::INT AS hit
      FROM fc_table f JOIN obs_table o ON f.city = o.city AND f.state = o.state
       AND date_trunc('hour', f.forecast_hour) = date_trunc('hour', o.recorded_at)
      WHERE o.temperature_f IS NOT NULL),
g AS (SELECT city, state, count(*) AS n, sum(e) AS s, max(e) AS mx, sum(hit) AS hits FROM p GROUP BY ALL)
SELECT city, state, n AS total_forecasts, ((2 * s + n) // (2 * n)) / 100.0 AS avg_temp_error_f,
       mx / 100.0 AS max_temp_error_f, ((2 * hits * 10000 + n) // (2 * n)) / 100.0 AS condition_accuracy_pct
FROM g
