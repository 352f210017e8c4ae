-- How far the data of each listed, polled or stored location gets.
WITH l AS (SELECT DISTINCT city, state FROM ({query:read_city_list})),
g AS (SELECT DISTINCT city FROM geocode_responses WHERE status = 200 AND json_type(TRY_CAST(body AS JSON), '$.results') = 'ARRAY'
      AND json_array_length(TRY_CAST(body AS JSON), '$.results') >= 1),
p AS (SELECT city, state, count(*) AS responses, count(*) FILTER (accepted) AS accepted FROM ({query:parse_weather_responses}) GROUP BY ALL),
o AS (SELECT city, state, count(DISTINCT event_id) AS readings, max(recorded_at)::TIMESTAMP AS last_reading FROM current_weather GROUP BY ALL),
k AS (SELECT city, state FROM l UNION SELECT city, state FROM p UNION SELECT city, state FROM o)
SELECT k.city, k.state, l.city IS NOT NULL AS listed, k.city IN (SELECT city FROM g) AS resolved, coalesce(responses, 0) AS responses,
       coalesce(accepted, 0) AS accepted, coalesce(readings, 0) AS readings, last_reading
FROM k LEFT JOIN l USING (city, state) LEFT JOIN p USING (city, state) LEFT JOIN o USING (city, state)
