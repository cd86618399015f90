-- The folded address of every location, or nulls if it has none.
SELECT l.policy_risk_location_id AS location_id,
       lower(rtrim(a.country_code, ' ')) AS country,
       lower(rtrim(a.state_abbreviation, ' ')) AS state,
       lower(rtrim(a.city, ' ')) AS city,
       lower(rtrim(a.postal_code, ' ')) AS postal_code
FROM policy_risk_location l
LEFT JOIN postal_address a ON a.parent_id = l.policy_risk_location_id
