-- Decoded forecast messages checked against the stored table's constraints, with rounded decimals when accepted.
WITH {forecast_messages}
SELECT "partition", "offset", event_id, reason IS NULL AS accepted, reason,
  CASE WHEN reason IS NULL THEN r_temperature_f END AS temperature_f, CASE WHEN reason IS NULL THEN r_pressure_hpa END AS pressure_hpa,
  CASE WHEN reason IS NULL THEN r_wind_speed_mph END AS wind_speed_mph, CASE WHEN reason IS NULL THEN r_precipitation_inch END AS precipitation_inch
FROM fc_validated
