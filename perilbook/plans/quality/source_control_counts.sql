-- Load the sixteen relations, check their schemas, and count rows, distinct rows and nulls.
WITH relations(relation, cells) AS (
              SELECT 'policy', [UNPACK(COLUMNS(*)::VARCHAR)] FROM insurance_policy
    UNION ALL SELECT 'address', [UNPACK(COLUMNS(*)::VARCHAR)] FROM postal_address
    UNION ALL SELECT 'policy_risk_location', [UNPACK(COLUMNS(*)::VARCHAR)] FROM policy_risk_location
    UNION ALL SELECT 'policy_risk_location_building', [UNPACK(COLUMNS(*)::VARCHAR)]
              FROM policy_risk_location_building
    UNION ALL SELECT 'custom_property', [UNPACK(COLUMNS(*)::VARCHAR)] FROM custom_property
    UNION ALL SELECT 'policy_coverage_part', [UNPACK(COLUMNS(*)::VARCHAR)] FROM policy_coverage_part
    UNION ALL SELECT 'policy_limit', [UNPACK(COLUMNS(*)::VARCHAR)] FROM policy_limit
    UNION ALL SELECT 'policy_deductible_sir', [UNPACK(COLUMNS(*)::VARCHAR)]
              FROM policy_deductible_sir
    UNION ALL SELECT 'v_bus', [policy_number] FROM v_bus
    UNION ALL SELECT 'fact_prem', [UNPACK(COLUMNS(* EXCLUDE (d_load))::VARCHAR)] FROM fact_prem
    UNION ALL SELECT DISTINCT 'policy_insured', [policy_insured_id::VARCHAR, policy_id::VARCHAR]
              FROM policy_insured
    UNION ALL SELECT 'policy_named_insured', [policy_insured_id::VARCHAR, name] FROM policy_insured
    UNION ALL SELECT list_name, if(list_name = 'underwriting_employee',
                                   [code_id::VARCHAR, first_name, last_name],
                                   [code_id::VARCHAR, label])
              FROM code_list
)
SELECT relation, count(cells) AS row_count, count(DISTINCT cells) AS distinct_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM unnest([
    'policy', 'address', 'policy_risk_location', 'policy_risk_location_building', 'custom_property',
    'policy_coverage_part', 'policy_limit', 'policy_deductible_sir', 'v_bus', 'fact_prem',
    'policy_insured', 'policy_named_insured', 'division', 'limit_definition',
    'custom_property_definition', 'underwriting_employee'
]) expected(relation)
LEFT JOIN relations USING (relation)
GROUP BY relation
