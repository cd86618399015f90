-- The register of reportable policies in force, with their parties and number of locations.
SELECT p.policy_id, p.policy_number, t.effective_date, t.expiration_date,
       p.product, p.underwriter, p.insured_name,
       (SELECT count(DISTINCT lower(rtrim(i.name, ' ')))
        FROM policy_insured i WHERE i.policy_id = p.policy_id) AS named_insureds,
       (SELECT count(*)
        FROM {{active_locations}} l WHERE l.policy_id = p.policy_id) AS active_locations
FROM {{policy_parties}} p
JOIN {{in_force}} t USING (policy_id)
WHERE lower(rtrim(p.product, ' ')) <> 'specie'
