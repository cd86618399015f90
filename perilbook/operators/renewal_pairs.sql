-- Every pair of a term and a policy that takes over from it.
WITH named AS (
    SELECT p.*, lower(rtrim(i.name, ' ')) AS name_key
    FROM {{policy_terms}} p JOIN policy_insured i USING (policy_id)
)
SELECT DISTINCT earlier.policy_id AS predecessor_id, later.policy_id
FROM named earlier
JOIN named later
  ON later.division_id = earlier.division_id AND later.name_key = earlier.name_key
 AND later.effective_date = earlier.expiration_date
WHERE earlier.name_key <> '' AND earlier.effective_date < later.effective_date
