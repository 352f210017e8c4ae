-- Least-squares correction of forecast to observed temperature per location over seven days.
WITH f AS (SELECT city, state, date_trunc('hour', forecast_hour::TIMESTAMP) AS hr, temperature_f
           FROM forecast_comparison WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY),
o AS (SELECT city, state, date_trunc('hour', recorded_at::TIMESTAMP) AS hr, temperature_f FROM current_weather WHERE temperature_f IS NOT NULL),
p AS (SELECT f.city, f.state, f.temperature_f::DOUBLE AS x, o.temperature_f::DOUBLE AS y
      FROM f JOIN o ON f.city = o.city AND f.state = o.state AND f.hr = o.hr),
g AS (SELECT city, state, count(*) AS pairs, count(DISTINCT x) AS xs, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
      FROM p GROUP BY ALL)
SELECT g.city, g.state, g.pairs, g.intercept, g.slope, sqrt(avg(power(p.y - g.intercept - g.slope * p.x, 2))) AS rmse
FROM g JOIN p USING (city, state) WHERE g.pairs >= 3 AND g.xs >= 2
GROUP BY g.city, g.state, g.pairs, g.intercept, g.slope
