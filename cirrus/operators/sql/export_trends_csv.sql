-- Hourly trends of 24 hours as the fixed-header CSV text columns.
WITH h AS (SELECT city, state, date_trunc('hour', recorded_at::TIMESTAMP) AS hour,
                  sum(CAST(temperature_f * 100 AS HUGEINT)) AS s, count(temperature_f) AS n,
                  max(temperature_f) AS mx, min(temperature_f) AS mn, stddev_samp(temperature_f::DOUBLE) AS sd,
                  count(*) AS c
           FROM current_weather WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 24 HOUR GROUP BY ALL)
SELECT city AS "City", state AS "State", strftime(hour, '%Y-%m-%d %H:%M:%S') AS "Timestamp",
       coalesce(CASE WHEN n > 0 THEN (sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100)::DECIMAL(18,2) END, 0)::DECIMAL(18,2)::VARCHAR AS "AvgTemp",
       coalesce(mx, 0)::DECIMAL(18,2)::VARCHAR AS "MaxTemp",
       coalesce(mn, 0)::DECIMAL(18,2)::VARCHAR AS "MinTemp",
       coalesce(round(sd, 2), 0)::DECIMAL(18,2)::VARCHAR AS "TempVariance",
       c::VARCHAR AS "SampleCount"
FROM h
