-- Readings per stored (code, label) against the dictionary label.
WITH d(code, label) AS (VALUES (0,'Clear'),(1,'Mainly clear'),(2,'Partly cloudy'),(3,'Overcast'),(45,'Foggy'),(48,'Rime fog'),
  (51,'Light drizzle'),(53,'Moderate drizzle'),(55,'Dense drizzle'),(61,'Light rain'),(63,'Moderate rain'),(65,'Heavy rain'),
  (71,'Light snow'),(73,'Moderate snow'),(75,'Heavy snow'),(77,'Snow grains'),(80,'Light rain showers'),(81,'Moderate rain showers'),
  (82,'Violent rain showers'),(85,'Light snow showers'),(86,'Heavy snow showers'),(95,'Thunderstorm'),
  (96,'Thunderstorm with slight hail'),(99,'Thunderstorm with heavy hail')),
g AS (SELECT weather_code, summary, count(*) AS readings FROM current_weather GROUP BY ALL)
SELECT weather_code, summary, coalesce(d.label, 'Unknown') AS expected_summary,
       coalesce(summary = coalesce(d.label, 'Unknown'), false) AS matches, readings
FROM g LEFT JOIN d ON g.weather_code = d.code
