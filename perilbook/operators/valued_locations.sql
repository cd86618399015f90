-- Every location of an existing policy, with the policy's terms and the location's amounts.
SELECT p.*, l.removed_from_policy_date AS removed, a.*
FROM policy_risk_location l
JOIN {{policy_terms}} p USING (policy_id)
JOIN {{location_property_max}} a ON a.location_id = l.policy_risk_location_id
