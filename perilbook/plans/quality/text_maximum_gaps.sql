-- Where taking the greatest text instead of the greatest number understates an amount.
SELECT location_id, property, max(property_value) AS reported_text,
       first(amount ORDER BY property_value DESC) AS reported_amount, max(amount) AS greatest_amount
FROM {{property_values}}
WHERE location_id IN (SELECT policy_risk_location_id FROM policy_risk_location)
  AND property IN ('value at risk', 'earthquake limit (per location)',
                   'windstorm limit (per location)')
GROUP BY location_id, property
HAVING greatest_amount IS NOT NULL AND coalesce(reported_amount < greatest_amount, true)
