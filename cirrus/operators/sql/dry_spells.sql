-- Longest run of consecutive dry calendar days per location over 30 days.
WITH d AS (SELECT city, state, recorded_at::TIMESTAMP::DATE AS day, count(*) FILTER (WHERE precipitation_inch > 0) AS wet
           FROM current_weather WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY GROUP BY ALL),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY city, state ORDER BY day) AS INTEGER) AS island FROM d WHERE wet = 0),
s AS (SELECT city, state, island, count(*) AS len, min(day) AS s, max(day) AS e FROM i GROUP BY ALL)
SELECT city, state, arg_max(len, (len, -epoch(s))) AS longest_days, arg_max(s, (len, -epoch(s))) AS start_day,
       arg_max(e, (len, -epoch(s))) AS end_day
FROM s GROUP BY ALL
