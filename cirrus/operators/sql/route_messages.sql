-- Distinct messages with their route by exact topic name.
SELECT DISTINCT topic, "partition", "offset",
       CASE topic WHEN 'weather.current' THEN 'observation' WHEN 'weather.forecast_comparison' THEN 'forecast' ELSE 'skip' END AS route
FROM weather_messages
