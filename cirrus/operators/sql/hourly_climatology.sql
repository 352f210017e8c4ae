-- Mean temperature and humidity per location by hour of day over 30 days.
SELECT city, state, hour(recorded_at::TIMESTAMP)::INT AS hour_of_day, count(*) AS readings,
       avg(temperature_f)::DOUBLE AS avg_temp, avg(humidity)::DOUBLE AS avg_humidity
FROM current_weather WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY
GROUP BY ALL
