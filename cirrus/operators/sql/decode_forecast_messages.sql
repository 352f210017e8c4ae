-- Forecast messages decoded into typed fields, with error = decode where the value is not a valid event.
WITH {forecast_messages}
SELECT "partition", "offset",
  CASE WHEN NOT bad THEN event_id END AS event_id, CASE WHEN NOT bad THEN city END AS city,
  CASE WHEN NOT bad THEN state END AS state, CASE WHEN NOT bad THEN "current_time" END AS "current_time",
  CASE WHEN NOT bad THEN current_weather_code END AS current_weather_code, CASE WHEN NOT bad THEN current_summary END AS current_summary,
  CASE WHEN NOT bad THEN forecast_hour END AS forecast_hour, CASE WHEN NOT bad THEN forecast_weather_code END AS forecast_weather_code,
  CASE WHEN NOT bad THEN forecast_summary END AS forecast_summary, CASE WHEN NOT bad THEN temperature_f END AS temperature_f,
  CASE WHEN NOT bad THEN humidity END AS humidity, CASE WHEN NOT bad THEN pressure_hpa END AS pressure_hpa,
  CASE WHEN NOT bad THEN wind_speed_mph END AS wind_speed_mph, CASE WHEN NOT bad THEN precipitation_inch END AS precipitation_inch,
  CASE WHEN NOT bad THEN message END AS message, CASE WHEN NOT bad THEN recorded_at END AS recorded_at,
  CASE WHEN bad THEN 'decode' END AS error
FROM fc_decoded
