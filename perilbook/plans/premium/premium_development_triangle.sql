-- How booked premium builds up, quarter by quarter, for the numbers that began in a quarter.
WITH origins AS (
    SELECT policy_key, date_trunc('quarter', min(effective_date))::DATE AS origin_quarter
    FROM {{policy_terms}}
    WHERE effective_date IS NOT NULL
    GROUP BY policy_key
), lagged AS (
    SELECT origin_quarter, amt,
           greatest(date_diff('quarter', origin_quarter, d_book::DATE), 0) AS quarter_lag
    FROM {{ledger_entries}}
    JOIN origins USING (policy_key)
    WHERE entry_type = 'premium' AND amt IS NOT NULL AND d_book IS NOT NULL
), cells AS (
    SELECT origin_quarter, unnest(range(max(quarter_lag) + 1)) AS quarter_lag
    FROM lagged
    GROUP BY origin_quarter
)
SELECT origin_quarter, quarter_lag::INTEGER AS quarter_lag, count(amt) AS entries,
       coalesce(sum(amt), 0) AS premium,
       sum(premium) OVER (PARTITION BY origin_quarter ORDER BY quarter_lag) AS cumulative_premium
FROM cells
LEFT JOIN lagged USING (origin_quarter, quarter_lag)
GROUP BY origin_quarter, quarter_lag
