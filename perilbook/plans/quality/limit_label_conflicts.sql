-- The policies whose reported limit and reported share come from different limit rows.
SELECT policy_id, policy_number,
       count(*) FILTER (definition = 'policy limit' AND wording = 'policy limit') AS both_ways,
       count(*) FILTER (definition = 'policy limit') - both_ways AS definition_only,
       count(*) FILTER (wording = 'policy limit') - both_ways AS wording_only
FROM {{labelled_limits}}
JOIN insurance_policy USING (policy_id)
GROUP BY policy_id, policy_number
HAVING definition_only > 0 OR wording_only > 0
