-- Hourly trends of the ten locations with the most hourly buckets in the last 24 hours.
WITH h AS (SELECT city, state, date_trunc('hour', recorded_at::TIMESTAMP) AS hour,
                  avg(temperature_f)::DOUBLE AS avg_temp, max(temperature_f) AS max_temp, min(temperature_f) AS min_temp,
                  count(*) AS sample_count
           FROM current_weather WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 24 HOUR GROUP BY ALL),
top AS (SELECT city, state FROM h GROUP BY city, state ORDER BY count(*) DESC, city, state LIMIT 10)
SELECT h.*, h.city || ', ' || h.state AS location FROM h JOIN top USING (city, state)
