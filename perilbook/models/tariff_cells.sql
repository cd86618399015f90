-- The cells of the tariff, with the limit and premium that it is fitted to.
WITH sole_holders AS (
    SELECT * FROM {{policy_terms}} QUALIFY count(*) OVER (PARTITION BY policy_key) = 1
)
SELECT product, underwriter_id, year(effective_date)::INTEGER AS effective_year,
       sum(limit_amount) AS total_limit, sum(premium) AS premium
FROM sole_holders
JOIN {{gross_premiums}} USING (policy_key)
JOIN {{greatest_policy_limit}} USING (policy_id)
WHERE effective_date IS NOT NULL AND limit_amount > 0 AND premium > 0
GROUP BY ALL
