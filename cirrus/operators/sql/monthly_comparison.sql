-- Monthly statistics per location over six months with change from the previous month present.
WITH o AS (SELECT city, state, temperature_f, recorded_at::TIMESTAMP AS recorded_at FROM current_weather),
m AS (SELECT city, state, date_trunc('month', recorded_at) AS month,
             sum(CAST(temperature_f * 100 AS HUGEINT)) AS s, count(temperature_f) AS n,
             max(temperature_f) AS mx, min(temperature_f) AS mn, stddev_samp(temperature_f) AS sd
      FROM o WHERE recorded_at >= TIMESTAMP '{as_of}' - INTERVAL 6 MONTH GROUP BY ALL),
l AS (SELECT *, lag(s) OVER w AS ps, lag(n) OVER w AS pn FROM m WINDOW w AS (PARTITION BY city, state ORDER BY month))
SELECT city, state, month,
  CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0 END AS avg_temp,
  mx::DOUBLE AS max_temp, mn::DOUBLE AS min_temp, round(sd, 2) AS variability,
  CASE WHEN n > 0 AND pn > 0 THEN sign(s * pn - ps * n) * ((2 * abs(s * pn - ps * n) + n * pn) // (2 * n * pn)) / 100.0 END AS change_from_prev_month
FROM l
