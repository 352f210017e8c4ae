-- Listed locations whose first geocoding candidate lies outside their state, with the readings affected.
WITH d AS (SELECT from_json(body, '{"cities": [{"city": "VARCHAR", "state": "VARCHAR"}]}') AS j FROM city_lists WHERE json_valid(body)),
loc AS (SELECT DISTINCT coalesce(c.city, '') AS city, coalesce(c.state, '') AS state FROM (SELECT unnest(j.cities) AS c FROM d)),
g AS (SELECT city, fetched_at, body, TRY_CAST(body AS JSON) AS js FROM geocode_responses WHERE status = 200),
u AS (SELECT city, fetched_at, body, js FROM g WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.results') = 'ARRAY'
        AND json_array_length(js, '$.results') >= 1),
best AS (SELECT city, arg_max(js, (fetched_at, body)) AS js FROM u GROUP BY city),
n(state, name) AS (VALUES
  ('AL','Alabama'), ('AK','Alaska'), ('AZ','Arizona'), ('AR','Arkansas'), ('CA','California'), ('CO','Colorado'), ('CT','Connecticut'),
  ('DE','Delaware'), ('DC','District of Columbia'), ('FL','Florida'), ('GA','Georgia'), ('HI','Hawaii'), ('ID','Idaho'), ('IL','Illinois'),
  ('IN','Indiana'), ('IA','Iowa'), ('KS','Kansas'), ('KY','Kentucky'), ('LA','Louisiana'), ('ME','Maine'), ('MD','Maryland'), ('MA','Massachusetts'),
  ('MI','Michigan'), ('MN','Minnesota'), ('MS','Mississippi'), ('MO','Missouri'), ('MT','Montana'), ('NE','Nebraska'), ('NV','Nevada'),
  ('NH','New Hampshire'), ('NJ','New Jersey'), ('NM','New Mexico'), ('NY','New York'), ('NC','North Carolina'), ('ND','North Dakota'), ('OH','Ohio'),
  ('OK','Oklahoma'), ('OR','Oregon'), ('PA','Pennsylvania'), ('PR','Puerto Rico'), ('RI','Rhode Island'), ('SC','South Carolina'),
  ('SD','South Dakota'), ('TN','Tennessee'), ('TX','Texas'), ('UT','Utah'), ('VT','Vermont'), ('VA','Virginia'), ('WA','Washington'),
  ('WV','West Virginia'), ('WI','Wisconsin'), ('WY','Wyoming')),
c AS (SELECT city, i, json_extract(js, '$.results[' || i || ']') AS e
      FROM (SELECT city, js, unnest(range(json_array_length(js, '$.results')::BIGINT)) AS i FROM best)),
j AS (SELECT loc.city, loc.state, c.i, c.e, coalesce(c.e->>'country_code' = 'US' AND c.e->>'admin1' = n.name, false) AS inside
      FROM loc JOIN n ON loc.state = n.state JOIN c ON c.city = loc.city),
f AS (SELECT city, state, arg_min(e, i) AS used, bool_or(i = 0 AND inside) AS placed, arg_min(e, i) FILTER (inside) AS own FROM j GROUP BY ALL),
k AS (SELECT city, state, count(DISTINCT event_id) AS readings FROM current_weather GROUP BY ALL)
SELECT f.city, f.state, (used->>'latitude')::DOUBLE AS used_latitude, (used->>'longitude')::DOUBLE AS used_longitude,
       (own->>'latitude')::DOUBLE AS right_latitude, (own->>'longitude')::DOUBLE AS right_longitude, coalesce(readings, 0) AS readings
FROM f LEFT JOIN k ON f.city = k.city AND f.state = k.state WHERE NOT placed
