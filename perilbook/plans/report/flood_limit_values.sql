-- The flood limits entered for locations of policies in finance's book with a defined limit.
SELECT DISTINCT v.location_id, v.amount AS flood_limit
FROM {{property_values}} v
JOIN policy_risk_location l ON l.policy_risk_location_id = v.location_id
WHERE v.property = 'flood limit (per location)' AND rtrim(v.property_value, ' ') <> '0'
  AND v.amount IS NOT NULL AND l.policy_id IN {{flood_eligible_policies}}
