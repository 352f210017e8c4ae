-- Daily weather profile per location over 30 days.
WITH o AS (SELECT * REPLACE (recorded_at::TIMESTAMP AS recorded_at) FROM current_weather
           WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY),
k AS (SELECT city, state, date_trunc('day', recorded_at) AS day, summary, count(*) AS c FROM o GROUP BY ALL),
m AS (SELECT city, state, day, arg_min(summary, (-c, summary)) AS dominant_summary FROM k GROUP BY ALL)
SELECT city, state, date_trunc('day', recorded_at) AS day, count(*) AS readings, avg(temperature_f)::DOUBLE AS avg_temp,
       min(temperature_f) AS min_temp, max(temperature_f) AS max_temp, avg(humidity)::DOUBLE AS avg_humidity,
       max(wind_speed_mph) AS max_wind, sum(precipitation_inch) AS total_precip, any_value(m.dominant_summary) AS dominant_summary
FROM o JOIN m USING (city, state) WHERE m.day = date_trunc('day', o.recorded_at)
GROUP BY city, state, date_trunc('day', recorded_at)
