-- Whether each policy number includes TRIA and Terrorism cover; conflicts give both answers.
SELECT DISTINCT p.policy_key, if(l.definition = 'tria', 'TRIA', 'Terrorism') AS coverage,
       if(l.is_not_covered, 'N', 'Y') AS flag
FROM {{policy_terms}} p
JOIN {{labelled_limits}} l USING (policy_id)
WHERE l.definition IN ('tria', 'terrorism') AND p.policy_key IS NOT NULL
  AND p.policy_id IN (SELECT policy_id FROM policy_risk_location)
