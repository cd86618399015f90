-- The most valuable live locations of each state; ties go to the lower location id.
SELECT country, state,
       (row_number() OVER by_value)::INTEGER AS position,
       location_id, policy_number, contents
FROM {{live_locations}}
JOIN {{location_states}} USING (location_id)
WHERE contents IS NOT NULL
WINDOW by_value AS (PARTITION BY country, state ORDER BY contents DESC, location_id)
QUALIFY position <= 10
