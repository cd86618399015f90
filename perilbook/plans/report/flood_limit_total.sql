-- For each location, the sum of its policy's flood limits. The report does not print it.
SELECT r.policy_risk_location_id AS location_id, policy_id,
       sum(l.amount)::DECIMAL(18,0) AS flood_limit_total
FROM policy_risk_location r
JOIN insurance_policy USING (policy_id)
JOIN {{labelled_limits}} l USING (policy_id)
WHERE l.definition = 'flood'
GROUP BY ALL
