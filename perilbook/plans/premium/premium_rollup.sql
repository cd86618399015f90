-- Premium in force by product and underwriter, with subtotals and a grand total.
WITH numbers AS (
    SELECT * FROM {{policy_terms}}
    WHERE policy_key IS NOT NULL AND product <> 'specie'
      AND DATE '2024-06-01' BETWEEN effective_date AND expiration_date
    QUALIFY policy_id = max(policy_id) OVER (PARTITION BY policy_key)
)
SELECT CASE grouping(product, underwriter_id)
           WHEN 0 THEN 'underwriter' WHEN 1 THEN 'product' ELSE 'total' END AS level,
       product, underwriter_id, count(*) AS policies,
       count(*) FILTER (net_policy_premium IS NULL) AS without_net,
       sum(gross_policy_premium) AS gross_premium, sum(net_policy_premium) AS net_premium
FROM numbers
LEFT JOIN {{net_premium}} USING (policy_key)
GROUP BY ROLLUP (product, underwriter_id)
