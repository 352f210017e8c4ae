-- Readings more than three sample deviations from their location's 30-day mean.
WITH o AS (SELECT city, state, event_id, recorded_at::TIMESTAMP AS recorded_at, temperature_f FROM current_weather
           WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY),
s AS (SELECT city, state, avg(temperature_f::DOUBLE) AS m, stddev_samp(temperature_f::DOUBLE) AS sd FROM o GROUP BY ALL)
SELECT city, state, event_id, recorded_at, temperature_f, (temperature_f::DOUBLE - m) / sd AS z_score
FROM o JOIN s USING (city, state)
WHERE sd > 0 AND abs(temperature_f::DOUBLE - m) > 3 * sd
