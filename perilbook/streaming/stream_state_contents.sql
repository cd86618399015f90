-- Keep state_contents, the live insured contents per state, current as valuations arrive.
SELECT country, state, count(*) AS locations, sum(contents) AS contents
FROM {{live_locations}}
JOIN {{location_states}} USING (location_id)
WHERE contents IS NOT NULL
GROUP BY country, state
