-- The locations that had not been removed by the start of the report date.
SELECT policy_risk_location_id AS location_id, policy_id, sequence AS location_number,
       removed_from_policy_date
FROM policy_risk_location
WHERE coalesce(removed_from_policy_date > TIMESTAMP '2024-06-01', true)
