-- Pressure statistics per condition text over 30 days.
WITH o AS (SELECT summary, pressure_hpa FROM current_weather WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY),
g AS (SELECT summary, count(*) AS occurrences, sum(CAST(pressure_hpa * 100 AS HUGEINT)) AS s, count(pressure_hpa) AS n,
             stddev_samp(pressure_hpa) AS sd, min(pressure_hpa) AS mn, max(pressure_hpa) AS mx FROM o GROUP BY summary)
SELECT summary, occurrences, sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0 AS avg_pressure,
       round(sd, 2) AS pressure_stddev, mn::DOUBLE AS min_pressure, mx::DOUBLE AS max_pressure
FROM g
