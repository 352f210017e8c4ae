-- Ten locations with the lowest and ten with the highest mean forecast error (at least five pairs).
WITH f AS (SELECT city, state, date_trunc('hour', forecast_hour::TIMESTAMP) AS hr, temperature_f
           FROM forecast_comparison WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY),
o AS (SELECT city, state, date_trunc('hour', recorded_at::TIMESTAMP) AS hr, temperature_f FROM current_weather
      WHERE temperature_f IS NOT NULL),
g AS (SELECT f.city, f.state, count(*) AS n, sum(CAST(abs(f.temperature_f - o.temperature_f) * 100 AS HUGEINT)) AS s
      FROM f JOIN o ON f.city = o.city AND f.state = o.state AND f.hr = o.hr GROUP BY ALL HAVING count(*) >= 5),
best AS (SELECT * FROM g ORDER BY s::DOUBLE / n ASC, city, state LIMIT 10),
worst AS (SELECT * FROM g ORDER BY s::DOUBLE / n DESC, city, state LIMIT 10)
SELECT city, state, ((2 * s + n) // (2 * n)) / 100.0 AS avg_error_f, n AS forecast_count, '🎯 Best' AS performance FROM best
UNION ALL
SELECT city, state, ((2 * s + n) // (2 * n)) / 100.0 AS avg_error_f, n AS forecast_count, '❌ Worst' AS performance FROM worst
