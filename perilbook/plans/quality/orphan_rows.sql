-- For every reference between tables, the rows that lead nowhere and so miss the report.
WITH links(reference, parent) AS (VALUES
    ('policy_risk_location.policy_id', 'a policy'),
    ('policy_coverage_part.policy_id', 'a policy'),
    ('policy_insured.policy_id', 'a policy'),
    ('postal_address.parent_id', 'a location'),
    ('policy_risk_location_building.policy_risk_location_id', 'a location'),
    ('custom_property.instance_id', 'a location'),
    ('policy_limit.policy_coverage_part_id', 'a part'),
    ('policy_deductible_sir.policy_coverage_part_id', 'a part'),
    ('insurance_policy.division_id', 'division'),
    ('insurance_policy.underwriter_id', 'underwriting_employee'),
    ('policy_limit.limit_definition_id', 'limit_definition'),
    ('custom_property.custom_property_definition_id', 'custom_property_definition')
), parents(parent, parent_id) AS (
              SELECT 'a policy', policy_id FROM insurance_policy
    UNION ALL SELECT 'a location', policy_risk_location_id FROM policy_risk_location
    UNION ALL SELECT 'a part', policy_coverage_part_id FROM policy_coverage_part
    UNION ALL SELECT list_name, code_id FROM code_list
), children(child, id) AS (
              SELECT 'policy_risk_location.policy_id', policy_id FROM policy_risk_location
    UNION ALL SELECT 'policy_coverage_part.policy_id', policy_id FROM policy_coverage_part
    UNION ALL SELECT 'policy_insured.policy_id', policy_id FROM policy_insured
    UNION ALL SELECT 'postal_address.parent_id', parent_id FROM postal_address
    UNION ALL SELECT 'policy_risk_location_building.policy_risk_location_id',
                     policy_risk_location_id FROM policy_risk_location_building
    UNION ALL SELECT 'custom_property.instance_id', instance_id FROM custom_property
    UNION ALL SELECT 'policy_limit.policy_coverage_part_id',
                     policy_coverage_part_id FROM policy_limit
    UNION ALL SELECT 'policy_deductible_sir.policy_coverage_part_id',
                     policy_coverage_part_id FROM policy_deductible_sir
    UNION ALL SELECT 'insurance_policy.division_id', division_id FROM insurance_policy
    UNION ALL SELECT 'insurance_policy.underwriter_id', underwriter_id FROM insurance_policy
    UNION ALL SELECT 'policy_limit.limit_definition_id', limit_definition_id FROM policy_limit
    UNION ALL SELECT 'custom_property.custom_property_definition_id',
                     custom_property_definition_id FROM custom_property
)
SELECT reference, count(child) AS child_rows, count(child) - count(id) AS null_rows,
       count(id) FILTER (parent_id IS NULL) AS orphans,
       count(DISTINCT id) FILTER (parent_id IS NULL) AS missing_ids
FROM links
LEFT JOIN children ON child = reference
LEFT JOIN parents ON parents.parent = links.parent AND parent_id = id
GROUP BY reference
