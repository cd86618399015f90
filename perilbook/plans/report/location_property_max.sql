-- Contents, earthquake limit and windstorm limit per location, with the texts they came from.
WITH winners AS (
    SELECT * FROM {{property_values}}
    QUALIFY row_number() OVER (PARTITION BY location_id, property ORDER BY property_value DESC) = 1
), insured AS (
    SELECT policy_risk_location_id AS id
    FROM policy_risk_location SEMI JOIN insurance_policy USING (policy_id)
)
SELECT id AS location_id,
       c.property_value AS contents_text, e.property_value AS eq_text, w.property_value AS ws_text,
       c.amount AS contents, e.amount AS eq_limit, w.amount AS ws_limit
FROM insured
LEFT JOIN winners c ON c.location_id = id AND c.property = 'value at risk'
LEFT JOIN winners e ON e.location_id = id AND e.property = 'earthquake limit (per location)'
LEFT JOIN winners w ON w.location_id = id AND w.property = 'windstorm limit (per location)'
