-- The share of the policies that expired before asof which were renewed, by month.
SELECT product, date_trunc('month', expiration_date)::DATE AS month, count(*) AS expiring,
       count(predecessor_id) AS renewed, count(predecessor_id) / count(*) AS retention
FROM {{policy_terms}}
LEFT JOIN (SELECT DISTINCT predecessor_id FROM {{renewal_pairs}}) ON predecessor_id = policy_id
WHERE effective_date < expiration_date AND expiration_date < DATE '2024-06-01'
GROUP BY ALL
