-- Every policy's underwriter as printed.
SELECT p.policy_id, concat(u.first_name, ' ', u.last_name) AS underwriter
FROM insurance_policy p
LEFT JOIN code_list u ON u.list_name = 'underwriting_employee' AND u.code_id = p.underwriter_id
