-- Listed locations with the first candidate of their city name's latest usable geocoding lookup.
WITH d AS (SELECT from_json(body, '{"cities": [{"city": "VARCHAR", "state": "VARCHAR"}]}') AS j FROM city_lists WHERE json_valid(body)),
loc AS (SELECT DISTINCT coalesce(c.city, '') AS city, coalesce(c.state, '') AS state FROM (SELECT unnest(j.cities) AS c FROM d)),
g AS (SELECT city, fetched_at, body, TRY_CAST(body AS JSON) AS js FROM geocode_responses WHERE status = 200),
u AS (SELECT city, fetched_at, body, js FROM g WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.results') = 'ARRAY'
        AND json_array_length(js, '$.results') >= 1),
best AS (SELECT city, arg_max(js, (fetched_at, body)) AS js FROM u GROUP BY city)
SELECT loc.city, loc.state, json_extract(best.js, '$.results[0].latitude')::DOUBLE AS latitude,
       json_extract(best.js, '$.results[0].longitude')::DOUBLE AS longitude
FROM loc JOIN best USING (city)
