-- Set aside the amount texts that are not plain numbers, to be corrected at the source.
SELECT location_id AS instance_id, property, property_value, count(*) AS copies,
       policy_risk_location_id IS NOT NULL AS is_location
FROM {{property_values}}
LEFT JOIN policy_risk_location ON policy_risk_location_id = location_id
WHERE amount IS NULL
  AND property IN ('value at risk', 'earthquake limit (per location)',
                   'windstorm limit (per location)', 'flood limit (per location)')
GROUP BY ALL
