-- Temperature statistics per location and day over 30 days.
WITH o AS (SELECT city, state, temperature_f, recorded_at::TIMESTAMP AS recorded_at FROM current_weather)
SELECT city, state, date_trunc('day', recorded_at) AS day,
       avg(temperature_f)::DOUBLE AS avg_temp, max(temperature_f) AS max_temp, min(temperature_f) AS min_temp,
       max(temperature_f) - min(temperature_f) AS daily_range, count(*) AS readings
FROM o WHERE recorded_at >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY
GROUP BY ALL
