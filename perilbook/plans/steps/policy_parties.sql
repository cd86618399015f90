-- Every policy's insured name, product and underwriter.
SELECT p.policy_id, p.policy_number,
       first(i.name ORDER BY lower(rtrim(i.name, ' ')) DESC NULLS LAST, i.name DESC)
           AS insured_name,
       p.product_label AS product, u.underwriter
FROM {{policy_terms}} p
JOIN {{underwriter_name}} u USING (policy_id)
LEFT JOIN policy_insured i USING (policy_id)
GROUP BY ALL
