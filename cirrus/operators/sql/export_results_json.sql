-- Extreme events of 30 days, as written to and read back from JSON records.
WITH o AS (SELECT * REPLACE (recorded_at::TIMESTAMP AS recorded_at) FROM current_weather)
SELECT city, state, recorded_at, temperature_f, humidity, wind_speed_mph, precipitation_inch, summary,
       CASE WHEN temperature_f > 100 THEN 'Extreme Heat' WHEN temperature_f < 0 THEN 'Extreme Cold'
            WHEN wind_speed_mph > 40 THEN 'High Winds' ELSE 'Heavy Rain' END AS event_type
FROM o WHERE recorded_at >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY
  AND (temperature_f > 100 OR temperature_f < 0 OR wind_speed_mph > 40 OR precipitation_inch > 1.000)
