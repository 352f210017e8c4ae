-- Longest run of consecutive readings with the same condition per location and condition, 30 days.
WITH o AS (SELECT city, state, event_id, summary, temperature_f, recorded_at::TIMESTAMP AS recorded_at FROM current_weather
           WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY),
s AS (SELECT *, CASE WHEN lag(summary) OVER w IS DISTINCT FROM summary THEN 1 ELSE 0 END AS st,
             row_number() OVER w AS rn FROM o
      WINDOW w AS (PARTITION BY city, state ORDER BY recorded_at, event_id, temperature_f NULLS FIRST)),
r AS (SELECT *, sum(st) OVER (PARTITION BY city, state ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run FROM s),
g AS (SELECT city, state, run, any_value(summary) AS summary, count(*) AS len, min(recorded_at) AS s_at, max(recorded_at) AS e_at FROM r GROUP BY ALL)
SELECT city, state, summary, arg_max(len, (len, -run)) AS longest_readings, arg_max(s_at, (len, -run)) AS start_at, arg_max(e_at, (len, -run)) AS end_at
FROM g GROUP BY ALL
