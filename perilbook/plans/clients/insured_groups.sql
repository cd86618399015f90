-- Group the policies that shared names or numbers link, over any number of steps.
WITH RECURSIVE marks AS (
    SELECT policy_id, 'name ' || nullif(lower(rtrim(name, ' ')), '') AS mark
    FROM policy_insured SEMI JOIN insurance_policy USING (policy_id)
    UNION
    SELECT policy_id, 'number ' || nullif(lower(rtrim(policy_number, ' ')), '')
    FROM insurance_policy
), links AS (
    SELECT DISTINCT a.policy_id, b.policy_id AS neighbour FROM marks a JOIN marks b USING (mark)
), reached AS (
    -- Only a policy without a lower neighbour can be the lowest of its group.
    SELECT policy_id, policy_id AS origin
    FROM insurance_policy ANTI JOIN (FROM links WHERE neighbour < policy_id) USING (policy_id)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (policy_id) WHERE neighbour > origin
)
SELECT policy_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY policy_id
