-- Temperature statistics per location and hour over 24 hours.
WITH o AS (SELECT city, state, temperature_f, recorded_at::TIMESTAMP AS recorded_at FROM current_weather)
SELECT city, state, date_trunc('hour', recorded_at) AS hour,
       avg(temperature_f)::DOUBLE AS avg_temp, max(temperature_f) AS max_temp, min(temperature_f) AS min_temp,
       stddev_samp(temperature_f) AS temp_variance, count(*) AS sample_count
FROM o WHERE recorded_at >= TIMESTAMP '{as_of}' - INTERVAL 24 HOUR
GROUP BY ALL
