-- Live contents and earthquake and windstorm limits by postal code, state, country and in all.
WITH members AS (
    SELECT location_id, contents, eq_limit, ws_limit, country, state, postal_code,
           grouping(country, state, postal_code) AS rolled_up
    FROM {{live_locations}}
    JOIN {{location_places}} USING (location_id)
    GROUP BY location_id, contents, eq_limit, ws_limit, country, ROLLUP (state, postal_code)
)
SELECT CASE rolled_up WHEN 0 THEN 'postal_code' WHEN 1 THEN 'state' ELSE 'country' END AS level,
       country, state, postal_code, count(*) AS locations,
       sum(contents) AS contents, sum(eq_limit) AS eq_limit, sum(ws_limit) AS ws_limit
FROM members
GROUP BY ALL
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), sum(contents), sum(eq_limit), sum(ws_limit)
FROM {{live_locations}}
