-- Daily mean per location over 30 days with the mean of the last seven daily rows.
-- The trailing mean is a double here; a 1e-9 nudge rounds its exact halves away from zero.
WITH o AS (SELECT city, state, temperature_f, date_trunc('day', recorded_at::TIMESTAMP) AS day FROM current_weather
           WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY),
d AS (SELECT city, state, day, sum(CAST(temperature_f * 100 AS HUGEINT)) AS s, count(temperature_f) AS n FROM o GROUP BY ALL)
SELECT city, state, day,
  CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0 END AS daily_avg_temp,
  round(m7 + sign(m7) * 1e-9, 2) AS moving_avg_7day
FROM (SELECT *, avg(CASE WHEN n > 0 THEN s::DOUBLE / n / 100.0 END)
                OVER (PARTITION BY city, state ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m7 FROM d)
