-- Street addresses, such as art depots, where one fire would hit several policies at once.
SELECT street_key, postal_key, count(DISTINCT policy_id) AS policies, count(*) AS locations,
       sum(contents) AS contents, max(contents) AS largest_contents
FROM {{live_locations}}
JOIN (SELECT DISTINCT * FROM {{address_keys}}) USING (location_id)
GROUP BY street_key, postal_key
HAVING policies >= 2
