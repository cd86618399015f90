-- How many deductibles the report counts and passes over, by label and cause.
WITH limits AS {{labelled_limits}}, judged AS (
    SELECT lower(rtrim(d.description, ' ')) AS label, d.amount, p.policy_number,
           EXISTS (FROM limits l WHERE l.policy_coverage_part_id = d.policy_coverage_part_id)
               AS limited,
           EXISTS (FROM limits l
                   WHERE l.policy_coverage_part_id = d.policy_coverage_part_id AND l.is_defined)
               AS defined
    FROM policy_deductible_sir d
    LEFT JOIN policy_coverage_part USING (policy_coverage_part_id)
    LEFT JOIN insurance_policy p USING (policy_id)
)
SELECT label,
       CASE WHEN policy_number IS NULL THEN 'no_policy'
            WHEN label IS NULL OR label NOT IN ('policy deductible', 'flood', 'windstorm',
                'florida windstorm', 'earthquake', 'california earthquake') THEN 'other_label'
            WHEN NOT limited THEN 'no_limit'
            WHEN NOT defined AND label NOT LIKE '%earthquake' THEN 'no_defined_limit'
            ELSE 'counted' END AS outcome,
       count(*) AS deductibles, max(amount) AS greatest_amount
FROM judged
GROUP BY ALL
