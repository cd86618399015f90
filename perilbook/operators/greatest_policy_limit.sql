-- Each policy's greatest policy limit.
SELECT policy_id, max(amount) AS limit_amount
FROM {{labelled_limits}}
WHERE definition = 'policy limit'
GROUP BY policy_id
