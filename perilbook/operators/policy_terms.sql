-- Every policy with its folded number, its dates, and its product as stored and folded.
SELECT p.policy_id, p.policy_number, lower(rtrim(p.policy_number, ' ')) AS policy_key,
       p.effective_date::DATE AS effective_date, p.expiration_date::DATE AS expiration_date,
       p.attachment_point, p.division_id, p.underwriter_id,
       d.label AS product_label, lower(rtrim(d.label, ' ')) AS product
FROM insurance_policy p
LEFT JOIN code_list d ON d.list_name = 'division' AND d.code_id = p.division_id
