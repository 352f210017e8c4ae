-- Null temperatures, null humidity, humidity out of range and repeated event ids.
SELECT 'Null Temperature Values' AS check_type, count(*) FILTER (WHERE temperature_f IS NULL) AS count FROM current_weather
UNION ALL SELECT 'Null Humidity Values', count(*) FILTER (WHERE humidity IS NULL) FROM current_weather
UNION ALL SELECT 'Invalid Humidity Range (>100 or <0)', count(*) FILTER (WHERE humidity > 100 OR humidity < 0) FROM current_weather
UNION ALL SELECT 'Duplicate Event IDs', count(*) - count(DISTINCT event_id) FROM current_weather
