-- Each typed amount beside the whole number that the report reads from it.
SELECT v.*
FROM {{property_values}} v
JOIN policy_risk_location ON policy_risk_location_id = v.location_id
JOIN insurance_policy USING (policy_id)
WHERE v.property IN ('value at risk', 'earthquake limit (per location)',
                     'windstorm limit (per location)', 'flood limit (per location)')
