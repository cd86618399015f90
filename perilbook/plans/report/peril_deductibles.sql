-- The highest policy, earthquake, windstorm and flood deductible per policy number.
WITH counting AS (
    SELECT policy_key, amount, lower(rtrim(description, ' ')) AS label
    FROM {{covered_deductibles}}
    WHERE label IN ('earthquake', 'california earthquake')
       OR has_defined_limit
          AND label IN ('policy deductible', 'windstorm', 'florida windstorm', 'flood')
)
SELECT policy_key,
       max(amount) FILTER (label = 'policy deductible') AS policy_deductible,
       max(amount) FILTER (label LIKE '%earthquake') AS eq_deductible,
       max(amount) FILTER (label LIKE '%windstorm') AS ws_deductible,
       max(amount) FILTER (label = 'flood') AS flood_deductible
FROM counting
GROUP BY policy_key
