-- Follow each policy back through its renewals to the first term: the client's tenure.
WITH RECURSIVE links AS (
    SELECT policy_id, min(predecessor_id) AS predecessor_id FROM {{renewal_pairs}} GROUP BY ALL
), chains AS (
    SELECT policy_id, NULL::BIGINT AS predecessor_id, policy_id AS first_policy_id, 0 AS renewals,
           effective_date::DATE AS client_since
    FROM insurance_policy ANTI JOIN links USING (policy_id)
    UNION ALL
    SELECT l.policy_id, l.predecessor_id, c.first_policy_id, c.renewals + 1, c.client_since
    FROM links l JOIN chains c ON c.policy_id = l.predecessor_id
)
SELECT * FROM chains
