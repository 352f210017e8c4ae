-- One observation event per accepted response.
WITH {weather_responses}
SELECT event_id, city, state, temperature_f, humidity, pressure_hpa, wind_speed_mph, precipitation_inch, weather_code,
       coalesce(l.label, 'Unknown') AS summary, recorded_at
FROM resp_events e LEFT JOIN labels l ON e.weather_code = l.code
