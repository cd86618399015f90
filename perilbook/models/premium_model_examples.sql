-- The rows, roles and labels of the premium model.
WITH judged AS (
    SELECT policy_id, premium,
           count(*) OVER (PARTITION BY policy_key) = 1 AND premium > 0
               AND effective_date < expiration_date AND expiration_date < DATE '2024-06-01'
               AS labelled
    FROM {{policy_terms}}
    LEFT JOIN {{gross_premiums}} USING (policy_key)
)
SELECT policy_id, if(labelled, if(policy_id % 5 = 0, 'test', 'train'), 'score') AS role, premium
FROM judged
