-- Every policy's term as dates.
SELECT policy_id, policy_number, effective_date, expiration_date FROM {{policy_terms}}
