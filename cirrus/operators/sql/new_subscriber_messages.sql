-- Messages of both event topics beyond what the log held when a subscriber first connected.
WITH m AS (SELECT * FROM weather_messages WHERE topic IN ('weather.current', 'weather.forecast_comparison')),
s AS (SELECT topic, "partition", max("offset") AS start FROM m WHERE "timestamp"::TIMESTAMP < TIMESTAMP '2025-06-24' GROUP BY ALL)
SELECT DISTINCT m.topic, m."partition", m."offset", m.key, m.value
FROM m LEFT JOIN s ON m.topic = s.topic AND m."partition" = s."partition" WHERE s.start IS NULL OR m."offset" > s.start
