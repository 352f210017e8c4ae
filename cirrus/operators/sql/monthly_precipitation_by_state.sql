-- Monthly precipitation per state over six months.
SELECT state, date_trunc('month', recorded_at::TIMESTAMP) AS month, count(*) AS readings, sum(precipitation_inch) AS total_precip,
       count(*) FILTER (WHERE precipitation_inch > 0) AS rainy_readings,
       (count(*) FILTER (WHERE precipitation_inch > 0))::DOUBLE / count(*) AS rain_share
FROM current_weather WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 6 MONTH
GROUP BY ALL
