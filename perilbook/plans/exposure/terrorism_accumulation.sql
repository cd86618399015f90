-- Live contents by city, and how much of them carries TRIA or Terrorism cover.
WITH covers AS (SELECT * FROM {{labelled_limits}} WHERE is_not_covered IS NOT TRUE)
SELECT country, state, city, count(*) AS locations, sum(contents) AS contents,
       sum(contents) FILTER (policy_id IN (SELECT policy_id FROM covers WHERE definition = 'tria'))
           AS tria_contents,
       sum(contents) FILTER (
           policy_id IN (SELECT policy_id FROM covers WHERE definition = 'terrorism')
       ) AS terrorism_contents
FROM {{live_locations}}
JOIN (SELECT DISTINCT location_id, country, state, city FROM {{location_places}})
    USING (location_id)
GROUP BY country, state, city
