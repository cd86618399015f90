-- Pairs of policies that share a number and a day, which makes the report cross their details.
WITH terms AS (SELECT * FROM {{policy_terms}} WHERE effective_date <= expiration_date)
SELECT a.policy_id AS first_policy_id, b.policy_id AS second_policy_id, policy_key,
       greatest(a.effective_date, b.effective_date) AS overlap_start,
       least(a.expiration_date, b.expiration_date) AS overlap_end,
       (overlap_end - overlap_start + 1)::INTEGER AS overlap_days
FROM terms a
JOIN terms b USING (policy_key)
WHERE a.policy_id < b.policy_id AND overlap_start <= overlap_end
