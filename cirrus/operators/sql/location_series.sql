-- One location's readings of the last seven days.
SELECT recorded_at::TIMESTAMP AS recorded_at, temperature_f, humidity, wind_speed_mph, precipitation_inch, summary
FROM current_weather
WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY AND city = 'Vellmont Crossing' AND state = 'AZ'
ORDER BY recorded_at
