-- Forecast table from accepted messages by location, current time and forecast hour: first event id, last values.
WITH {forecast_messages},
a AS (SELECT * FROM fc_validated WHERE reason IS NULL)
SELECT arg_min(event_id, ("timestamp", "partition", "offset")) AS event_id, city, state, "current_time",
  arg_max(current_weather_code, ("timestamp", "partition", "offset")) AS current_weather_code,
  arg_max(current_summary, ("timestamp", "partition", "offset")) AS current_summary, forecast_hour,
  arg_max(forecast_weather_code, ("timestamp", "partition", "offset")) AS forecast_weather_code,
  arg_max(forecast_summary, ("timestamp", "partition", "offset")) AS forecast_summary,
  arg_max(r_temperature_f, ("timestamp", "partition", "offset")) AS temperature_f,
  arg_max(humidity, ("timestamp", "partition", "offset")) AS humidity,
  arg_max(r_pressure_hpa, ("timestamp", "partition", "offset")) AS pressure_hpa,
  arg_max(r_wind_speed_mph, ("timestamp", "partition", "offset")) AS wind_speed_mph,
  arg_max(r_precipitation_inch, ("timestamp", "partition", "offset")) AS precipitation_inch,
  arg_max(message, ("timestamp", "partition", "offset")) AS message,
  arg_max(recorded_at, ("timestamp", "partition", "offset")) AS recorded_at
FROM a GROUP BY city, state, "current_time", forecast_hour
