-- How much each monthly report's premium changed afterwards because entries arrived late.
WITH premiums AS (
    SELECT * FROM {{ledger_entries}}
    WHERE entry_type = 'premium' AND policy_key IS NOT NULL AND amt IS NOT NULL
)
SELECT instant::DATE AS cutoff,
       coalesce(sum(amt) FILTER (d_load IS NULL OR d_load::DATE <= instant), 0) AS known_premium,
       coalesce(sum(amt) FILTER (d_load::DATE > instant), 0) AS late_premium,
       count(*) FILTER (d_load::DATE > instant) AS late_rows,
       count(DISTINCT policy_key) FILTER (d_load::DATE > instant) AS policies_restated
FROM generate_series(TIMESTAMP '2020-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) c(instant)
LEFT JOIN premiums ON d_book <= instant
GROUP BY instant
