-- Stored observations recorded on or after 2025-06-01 00:00, all columns as stored.
SELECT event_id, city, state, temperature_f, humidity, pressure_hpa, wind_speed_mph, precipitation_inch, weather_code, summary,
       recorded_at::TIMESTAMP AS recorded_at, created_at::TIMESTAMP AS created_at
FROM current_weather WHERE recorded_at::TIMESTAMP >= TIMESTAMP '2025-06-01 00:00:00'
