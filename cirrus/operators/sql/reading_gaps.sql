-- Gaps over two hours between consecutive distinct reading times per location, 30 days.
WITH t AS (SELECT DISTINCT city, state, recorded_at::TIMESTAMP AS recorded_at FROM current_weather
           WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY),
n AS (SELECT *, lead(recorded_at) OVER (PARTITION BY city, state ORDER BY recorded_at) AS nx FROM t)
SELECT city, state, recorded_at AS gap_start, nx AS gap_end, (epoch_us(nx) - epoch_us(recorded_at)) / 3600000000.0 AS gap_hours
FROM n WHERE nx IS NOT NULL AND epoch_us(nx) - epoch_us(recorded_at) > 7200000000
