-- The twenty largest week-over-week mean temperature changes, coloured for a chart.
WITH o AS (SELECT city, state, temperature_f, recorded_at::TIMESTAMP AS recorded_at FROM current_weather),
b AS (SELECT date_trunc('week', TIMESTAMP '{as_of}') AS this_start),
s AS (SELECT city, state,
             count(*) FILTER (WHERE recorded_at >= this_start) AS n_this_rows,
             count(*) FILTER (WHERE recorded_at < this_start) AS n_last_rows,
             avg(temperature_f::DOUBLE) FILTER (WHERE recorded_at >= this_start) AS avg_temp_current,
             avg(temperature_f::DOUBLE) FILTER (WHERE recorded_at < this_start) AS avg_temp_last
      FROM o, b WHERE recorded_at >= this_start - INTERVAL 7 DAY GROUP BY city, state),
c AS (SELECT city, state, avg_temp_current, avg_temp_last, avg_temp_current - avg_temp_last AS temp_change,
             (avg_temp_current - avg_temp_last) / nullif(avg_temp_last, 0) * 100 AS percent_change
      FROM s WHERE n_this_rows > 0 AND n_last_rows > 0)
SELECT *, city || ', ' || state AS location, CASE WHEN temp_change > 0 THEN 'Warming' ELSE 'Cooling' END AS color
FROM c ORDER BY abs(temp_change) DESC NULLS LAST, city, state LIMIT 20
