-- Why each policy is or is not on the report.
WITH facts AS (
    SELECT p.*,
           EXISTS (FROM policy_risk_location l WHERE l.policy_id = p.policy_id) AS located,
           EXISTS (FROM {{active_locations}} l WHERE l.policy_id = p.policy_id) AS active,
           EXISTS (FROM {{greatest_policy_limit}} l WHERE l.policy_id = p.policy_id) AS limited
    FROM {{policy_terms}} p
), judged AS (
    SELECT *, CASE WHEN policy_number IS NULL THEN 'no_number'
                   WHEN effective_date IS NULL OR expiration_date IS NULL THEN 'no_dates'
                   WHEN DATE '2024-06-01' NOT BETWEEN effective_date AND expiration_date
                       THEN 'not_in_term'
                   WHEN product IS NULL THEN 'no_product'
                   WHEN product = 'specie' THEN 'specie'
                   WHEN NOT located THEN 'no_location'
                   WHEN NOT limited THEN 'no_policy_limit'
                   WHEN NOT active THEN 'all_removed'
                   ELSE 'ok' END AS reason
    FROM facts
)
SELECT policy_id, reason,
       (active OR NOT located) AND EXISTS (
           FROM judged o WHERE o.policy_key = j.policy_key AND o.reason IN ('ok', 'all_removed')
       ) AS on_report
FROM judged j
