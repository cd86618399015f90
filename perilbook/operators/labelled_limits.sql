-- Every limit of a known coverage part, with its folded definition and wording.
SELECT c.policy_id, l.*, d.code_id IS NOT NULL AS is_defined,
       lower(rtrim(d.label, ' ')) AS definition, lower(rtrim(l.description, ' ')) AS wording
FROM policy_limit l
JOIN policy_coverage_part c USING (policy_coverage_part_id)
LEFT JOIN code_list d ON d.list_name = 'limit_definition' AND d.code_id = l.limit_definition_id
