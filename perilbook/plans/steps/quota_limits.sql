-- The limits from which the insurer's share is computed.
SELECT policy_id, policy_key, amount, full_quota_amount
FROM {{labelled_limits}}
JOIN {{policy_terms}} USING (policy_id)
WHERE wording = 'policy limit' AND policy_key IS NOT NULL
