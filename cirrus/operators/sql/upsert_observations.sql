-- Observation table from accepted messages: first city and state, last values, by arrival order.
WITH {observation_messages},
a AS (SELECT * FROM obs_validated WHERE reason IS NULL)
SELECT event_id,
  arg_min(city, ("timestamp", "partition", "offset")) AS city, arg_min(state, ("timestamp", "partition", "offset")) AS state,
  arg_max(r_temperature_f, ("timestamp", "partition", "offset")) AS temperature_f,
  arg_max(humidity, ("timestamp", "partition", "offset")) AS humidity,
  arg_max(r_pressure_hpa, ("timestamp", "partition", "offset")) AS pressure_hpa,
  arg_max(r_wind_speed_mph, ("timestamp", "partition", "offset")) AS wind_speed_mph,
  arg_max(r_precipitation_inch, ("timestamp", "partition", "offset")) AS precipitation_inch,
  arg_max(weather_code, ("timestamp", "partition", "offset")) AS weather_code,
  arg_max(summary, ("timestamp", "partition", "offset")) AS summary,
  arg_max(recorded_at, ("timestamp", "partition", "offset")) AS recorded_at
FROM a GROUP BY event_id
