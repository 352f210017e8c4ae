-- Locations whose latest reading is older than two hours before as_of.
WITH g AS (SELECT city, state, max(recorded_at::TIMESTAMP) AS last_reading FROM current_weather GROUP BY ALL)
SELECT city, state, last_reading, (epoch_us(TIMESTAMP '{as_of}') - epoch_us(last_reading)) / 3600000000.0 AS hours_since
FROM g WHERE last_reading < TIMESTAMP '{as_of}' - INTERVAL 2 HOUR
