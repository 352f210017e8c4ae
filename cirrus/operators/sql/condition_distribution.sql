-- Each condition's share of its location's readings over 30 days.
WITH o AS (SELECT city, state, summary, temperature_f, humidity, recorded_at::TIMESTAMP AS recorded_at FROM current_weather),
g AS (SELECT city, state, summary, count(*) AS occurrence_count, avg(temperature_f)::DOUBLE AS avg_temp_during,
             avg(humidity)::DOUBLE AS avg_humidity
      FROM o WHERE recorded_at >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY GROUP BY ALL),
t AS (SELECT *, sum(occurrence_count) OVER (PARTITION BY city, state) AS total FROM g)
SELECT city, state, summary, occurrence_count,
       ((2 * occurrence_count * 10000 + total) // (2 * total)) / 100.0 AS percentage,
       avg_temp_during, avg_humidity
FROM t
