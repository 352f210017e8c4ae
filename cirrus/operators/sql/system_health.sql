-- Six health figures of the observation table.
WITH o AS (SELECT city, state, recorded_at::TIMESTAMP AS recorded_at FROM current_weather),
g AS (SELECT count(DISTINCT city || ', ' || state) AS cities, count(*) AS readings, max(recorded_at) AS latest,
             min(recorded_at) AS oldest FROM o),
p AS (SELECT count(*) AS n FROM o GROUP BY city, state),
a AS (SELECT sum(n) AS s, count(*) AS k FROM p)
SELECT 'Total Cities Tracked' AS metric, cities::VARCHAR AS value FROM g
UNION ALL SELECT 'Total Weather Readings', readings::VARCHAR FROM g
UNION ALL SELECT 'Latest Reading Time', strftime(latest, '%Y-%m-%d %H:%M:%S') FROM g
UNION ALL SELECT 'Oldest Reading Time', strftime(oldest, '%Y-%m-%d %H:%M:%S') FROM g
UNION ALL SELECT 'Data Coverage (Days)', ((epoch_us(latest) - epoch_us(oldest)) // 86400000000)::BIGINT::VARCHAR FROM g
UNION ALL SELECT 'Average Readings Per City', CASE WHEN k > 0 THEN ((2 * s + k) // (2 * k))::BIGINT::VARCHAR END FROM a
