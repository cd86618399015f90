-- Every defined limit of every policy.
SELECT policy_id, policy_number, policy_coverage_part_id, definition, description,
       amount, full_quota_amount, is_not_covered
FROM {{labelled_limits}}
JOIN insurance_policy USING (policy_id)
WHERE is_defined
