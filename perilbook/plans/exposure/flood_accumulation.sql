-- Live flood limits by state, split into what the report shows and what it omits.
WITH limits AS (
    SELECT location_id, max(amount) AS flood_limit
    FROM {{property_values}}
    WHERE property = 'flood limit (per location)' AND amount > 0
    GROUP BY location_id
), flooded AS (
    SELECT country, state, flood_limit, policy_id IN {{flood_eligible_policies}} AS reported
    FROM {{live_locations}}
    JOIN limits USING (location_id)
    JOIN {{location_states}} USING (location_id)
)
SELECT country, state, count(*) AS locations, sum(if(reported, flood_limit, 0)) AS reported_limit,
       sum(if(reported, 0, flood_limit)) AS omitted_limit
FROM flooded
GROUP BY country, state
