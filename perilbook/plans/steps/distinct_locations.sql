-- The spine of the remaining locations without repeated addresses and buildings.
SELECT DISTINCT * EXCLUDE (removed_from_policy_date)
FROM {{location_spine}}
WHERE coalesce(removed_from_policy_date > TIMESTAMP '2024-06-01', true)
