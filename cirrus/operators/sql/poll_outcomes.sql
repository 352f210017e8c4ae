-- Per poll, locations with an accepted response and the others.
WITH {weather_responses},
l AS (SELECT poll_id, city, state, bool_or(reason IS NULL) AS ok FROM resp_parsed GROUP BY ALL)
SELECT poll_id, count(*) FILTER (WHERE ok) AS success, count(*) FILTER (WHERE NOT ok) AS failed FROM l GROUP BY poll_id
