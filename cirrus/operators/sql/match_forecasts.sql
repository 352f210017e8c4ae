-- Every forecast of seven days paired with every observation of its location and hour.
WITH f AS (SELECT city, state, forecast_hour::TIMESTAMP AS forecast_hour, temperature_f, forecast_summary
           FROM forecast_comparison WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY),
o AS (SELECT city, state, date_trunc('hour', recorded_at::TIMESTAMP) AS hr, temperature_f, summary FROM current_weather)
SELECT f.city, f.state, f.forecast_hour, f.temperature_f AS forecast_temp, o.temperature_f AS actual_temp,
       abs(f.temperature_f - o.temperature_f) AS temp_error, f.forecast_summary, o.summary AS actual_summary,
       CASE WHEN f.forecast_summary = o.summary THEN 'Correct' ELSE 'Incorrect' END AS condition_accuracy
FROM f LEFT JOIN o ON f.city = o.city AND f.state = o.state AND date_trunc('hour', f.forecast_hour) = o.hr
