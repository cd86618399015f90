-- The sums of premium and of deductions per policy number.
SELECT lower(rtrim(pol_num, ' ')) AS policy_key,
       (sum(amt) FILTER (amt_type ILIKE 'premium%'))::DECIMAL(19,4) AS gross_policy_premium,
       (sum(amt) FILTER (amt_type ILIKE 'add_ded%'))::DECIMAL(19,4) AS add_ded
FROM {{booked_ledger}}
WHERE pol_num IS NOT NULL
GROUP BY ALL
