-- Each policy number's premium movement and running balances at the monthly cutoffs.
WITH monthly AS (
    SELECT policy_key,
           if(d_book = date_trunc('month', d_book), d_book::DATE, last_day(d_book) + 1) AS cutoff,
           sum(amt) FILTER (entry_type = 'premium') AS premium,
           sum(amt) FILTER (entry_type = 'add_ded') AS deduction
    FROM {{ledger_entries}}
    WHERE entry_type IN ('premium', 'add_ded') AND policy_key IS NOT NULL AND d_book IS NOT NULL
    GROUP BY ALL
)
SELECT m.policy_key, m.cutoff, m.premium AS premium_movement, sum(e.premium) AS gross_balance,
       sum(e.premium) - sum(e.deduction) AS net_balance
FROM monthly m
JOIN monthly e ON e.policy_key = m.policy_key AND e.cutoff <= m.cutoff
GROUP BY ALL
