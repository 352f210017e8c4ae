-- Daily precipitation per location over 30 days, days with any precipitation.
WITH o AS (SELECT city, state, precipitation_inch, humidity, recorded_at::TIMESTAMP AS recorded_at FROM current_weather)
SELECT city, state, date_trunc('day', recorded_at) AS day, sum(precipitation_inch) AS total_precip,
       avg(humidity)::DOUBLE AS avg_humidity, count(*) FILTER (WHERE precipitation_inch > 0) AS rainy_readings,
       count(*) AS total_readings,
       ((2 * count(*) FILTER (WHERE precipitation_inch > 0) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS rain_percentage
FROM o WHERE recorded_at >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY
GROUP BY ALL HAVING sum(precipitation_inch) > 0
