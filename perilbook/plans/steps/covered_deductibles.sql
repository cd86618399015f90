-- The deductibles whose coverage part has a limit, and whether one of those is defined.
SELECT p.policy_key, d.policy_coverage_part_id, d.description, d.amount,
       d.policy_coverage_part_id IN (
           SELECT policy_coverage_part_id FROM {{labelled_limits}} WHERE is_defined
       ) AS has_defined_limit
FROM policy_deductible_sir d
JOIN policy_coverage_part USING (policy_coverage_part_id)
JOIN {{policy_terms}} p USING (policy_id)
WHERE p.policy_key IS NOT NULL
  AND d.policy_coverage_part_id IN (SELECT policy_coverage_part_id FROM policy_limit)
