-- One row per listed entry of each location-list document, with its poll interval.
WITH d AS (SELECT list_id, from_json(body, '{"update_interval_minutes": "BIGINT", "cities": [{"city": "VARCHAR", "state": "VARCHAR"}]}') AS j
           FROM city_lists WHERE json_valid(body)),
e AS (SELECT list_id, j.update_interval_minutes AS iv, unnest(j.cities) AS c, generate_subscripts(j.cities, 1) - 1 AS position FROM d)
SELECT list_id, position::INT AS position, coalesce(c.city, '') AS city, coalesce(c.state, '') AS state,
       (CASE WHEN iv > 0 THEN least(iv, 2147483647) ELSE 30 END)::INT AS update_interval_minutes
FROM e
