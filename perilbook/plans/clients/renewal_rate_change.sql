-- Each renewal's premium per unit of limit, relative to that of the term it renews.
WITH prices AS (
    SELECT policy_id, policy_key, premium, limit_amount,
           CASE WHEN premium > 0 AND limit_amount > 0
                THEN premium::DOUBLE / limit_amount::DOUBLE END AS rate
    FROM {{policy_terms}}
    LEFT JOIN {{gross_premiums}} USING (policy_key)
    LEFT JOIN {{greatest_policy_limit}} USING (policy_id)
), renewals AS (
    SELECT policy_id, min(predecessor_id) AS predecessor_id FROM {{renewal_pairs}} GROUP BY ALL
)
SELECT r.policy_id, r.predecessor_id, later.premium, later.limit_amount,
       earlier.premium AS previous_premium, earlier.limit_amount AS previous_limit,
       CASE WHEN later.policy_key <> earlier.policy_key THEN later.rate / earlier.rate END
           AS rate_ratio
FROM renewals r
JOIN prices later ON later.policy_id = r.policy_id
JOIN prices earlier ON earlier.policy_id = r.predecessor_id
