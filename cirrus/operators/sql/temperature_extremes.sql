-- The five hottest and five coldest readings of the last 24 hours.
WITH o AS (SELECT * REPLACE (recorded_at::TIMESTAMP AS recorded_at) FROM current_weather
           WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 24 HOUR AND temperature_f IS NOT NULL),
h AS (SELECT 'Hottest' AS category, city, state, temperature_f, humidity, recorded_at FROM o ORDER BY temperature_f DESC, event_id LIMIT 5),
c AS (SELECT 'Coldest' AS category, city, state, temperature_f, humidity, recorded_at FROM o ORDER BY temperature_f ASC, event_id LIMIT 5)
SELECT * FROM h UNION ALL SELECT * FROM c
