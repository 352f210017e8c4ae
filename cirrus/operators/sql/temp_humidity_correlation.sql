-- Pearson correlation of temperature and humidity per location over 30 days.
WITH o AS (SELECT city, state, temperature_f::DOUBLE AS t, humidity::DOUBLE AS h,
                  (temperature_f IS NOT NULL AND humidity IS NOT NULL) AS both_
           FROM current_weather WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY),
g AS (SELECT city, state, count(*) AS sample_size,
             covar_pop(t, h) FILTER (WHERE both_) AS cv, stddev_pop(t) FILTER (WHERE both_) AS st,
             stddev_pop(h) FILTER (WHERE both_) AS sh, count(*) FILTER (WHERE both_) AS n
      FROM o GROUP BY ALL)
SELECT city, state, CASE WHEN n >= 2 AND st > 1e-9 AND sh > 1e-9 THEN round(cv / (st * sh), 3) END AS temp_humidity_correlation,
       sample_size
FROM g WHERE sample_size >= 20
