-- Each policy's limit beside the contents of its live locations, to find the underinsured.
SELECT policy_id, count(*) AS locations, sum(contents) AS total_contents,
       max(contents) AS largest_contents, limit_amount::DECIMAL(18,0) AS policy_limit,
       CASE WHEN limit_amount IS NOT NULL
            THEN count(*) FILTER (contents > round(limit_amount)) END AS locations_over_limit
FROM {{live_locations}}
LEFT JOIN {{greatest_policy_limit}} USING (policy_id)
GROUP BY policy_id, limit_amount
