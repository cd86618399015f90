-- Each number's premium in all, and as booked by the report date.
SELECT policy_key, sum(amt) AS premium,
       sum(amt) FILTER (d_book <= TIMESTAMP '2024-06-01') AS booked_premium
FROM {{ledger_entries}}
WHERE entry_type = 'premium'
GROUP BY policy_key
