-- Wind statistics per location over seven days with a class from the exact mean.
WITH o AS (SELECT city, state, wind_speed_mph, recorded_at::TIMESTAMP AS recorded_at FROM current_weather),
g AS (SELECT city, state, sum(CAST(wind_speed_mph * 100 AS HUGEINT)) AS s, count(wind_speed_mph) AS n,
             max(wind_speed_mph) AS mx, min(wind_speed_mph) AS mn, count(*) AS readings
      FROM o WHERE recorded_at >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY GROUP BY ALL)
SELECT city, state, sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0 AS avg_wind_speed,
       mx::DOUBLE AS max_wind_speed, mn::DOUBLE AS min_wind_speed,
       CASE WHEN s < 500 * n THEN 'Calm' WHEN s < 1500 * n THEN 'Moderate' WHEN s < 2500 * n THEN 'Breezy' ELSE 'Windy' END AS wind_classification,
       readings
FROM g
