-- City names listed under more than one state.
WITH d AS (SELECT from_json(body, '{"cities": [{"city": "VARCHAR", "state": "VARCHAR"}]}') AS j FROM city_lists WHERE json_valid(body)),
e AS (SELECT unnest(j.cities) AS c FROM d),
g AS (SELECT coalesce(c.city, '') AS city, list_sort(list_distinct(list(coalesce(c.state, '')))) AS states FROM e GROUP BY 1)
SELECT city, states, len(states)::INT AS state_count FROM g WHERE len(states) >= 2
