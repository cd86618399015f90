-- Terms, product, underwriter, policy limit, excess and one insured name per policy number.
SELECT p.policy_key,
       first(i.name ORDER BY lower(rtrim(i.name, ' ')) DESC NULLS LAST, i.name DESC)
           AS insured_name,
       p.effective_date, p.expiration_date, p.product_label AS product, u.underwriter,
       l.amount::DECIMAL(18,0) AS policy_limit, p.attachment_point AS excess
FROM {{policy_terms}} p
JOIN {{underwriter_name}} u USING (policy_id)
JOIN {{labelled_limits}} l USING (policy_id)
LEFT JOIN policy_insured i USING (policy_id)
WHERE l.definition = 'policy limit' AND p.policy_key IS NOT NULL
  AND p.policy_id IN (SELECT policy_id FROM policy_risk_location)
GROUP BY ALL
