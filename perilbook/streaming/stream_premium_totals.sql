-- Keep premium_totals, the gross and net premium per policy number, current.
SELECT policy_key, count(*) AS entries, max(d_book) AS last_booked,
       sum(amt) FILTER (entry_type = 'premium') AS gross_premium,
       sum(amt) FILTER (entry_type = 'add_ded') AS add_ded,
       gross_premium - add_ded AS net_premium
FROM {{ledger_entries}}
WHERE entry_type IN ('premium', 'add_ded') AND policy_key IS NOT NULL AND d_book IS NOT NULL
GROUP BY policy_key
