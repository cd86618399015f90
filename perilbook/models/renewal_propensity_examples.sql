-- The rows, roles and labels of the renewal model.
SELECT policy_id,
       if(expiration_date >= DATE '2024-06-01', 'score', if(policy_id % 5 = 0, 'test', 'train'))
           AS role,
       CASE WHEN expiration_date < DATE '2024-06-01'
            THEN policy_id IN (SELECT predecessor_id FROM {{renewal_pairs}}) END AS renewed
FROM {{policy_terms}}
WHERE effective_date < expiration_date
