-- Consecutive condition pairs per location over 30 days, seen at least twice.
WITH o AS (SELECT city, state, event_id, summary, temperature_f, recorded_at::TIMESTAMP AS recorded_at FROM current_weather
           WHERE recorded_at::TIMESTAMP >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY),
p AS (SELECT city, state, summary AS current_weather, temperature_f,
             lead(summary) OVER (PARTITION BY city, state ORDER BY recorded_at, event_id, temperature_f NULLS FIRST) AS next_weather,
             row_number() OVER (PARTITION BY city, state ORDER BY recorded_at DESC, event_id DESC, temperature_f DESC NULLS LAST) AS rn_rev
      FROM o)
SELECT city, state, current_weather, next_weather, count(*) AS transition_count,
       CASE WHEN count(temperature_f) > 0 THEN
         sign(sum(CAST(temperature_f * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(temperature_f * 100 AS HUGEINT))) + count(temperature_f)) // (2 * count(temperature_f))) / 100.0 END AS avg_temp_at_transition
FROM p WHERE rn_rev > 1
GROUP BY ALL HAVING count(*) >= 2
