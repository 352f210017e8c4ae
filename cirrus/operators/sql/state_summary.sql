-- Per-state statistics over readings of the last 24 hours.
WITH o AS (SELECT * REPLACE (recorded_at::TIMESTAMP AS recorded_at) FROM current_weather
           WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 24 HOUR),
g AS (SELECT state, count(DISTINCT city) AS cities_tracked,
             sum(CAST(temperature_f * 100 AS HUGEINT)) AS st, count(temperature_f) AS nt,
             max(temperature_f) AS mx, min(temperature_f) AS mn,
             sum(CAST(humidity AS HUGEINT) * 100) AS sh, count(humidity) AS nh,
             sum(CAST(wind_speed_mph * 100 AS HUGEINT)) AS sw, count(wind_speed_mph) AS nw
      FROM o GROUP BY state)
SELECT state, cities_tracked,
  CASE WHEN nt > 0 THEN sign(st) * ((2 * abs(st) + nt) // (2 * nt)) / 100.0 END AS avg_temp,
  mx::DOUBLE AS max_temp, mn::DOUBLE AS min_temp, (mx - mn)::DOUBLE AS temp_range,
  CASE WHEN nh > 0 THEN sign(sh) * ((2 * abs(sh) + nh) // (2 * nh)) / 100.0 END AS avg_humidity,
  CASE WHEN nw > 0 THEN sign(sw) * ((2 * abs(sw) + nw) // (2 * nw)) / 100.0 END AS avg_wind_speed
FROM g
