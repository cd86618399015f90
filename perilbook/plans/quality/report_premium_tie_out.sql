-- Every premium and deduction entry, by whether it is on the report or why not.
WITH printed AS (
    SELECT DISTINCT lower(rtrim(Policy_Number, ' ')) AS policy_key,
           Gross_Policy_Premium AS gross, Net_Policy_Premium AS net
    FROM {{exposure_report}}
), entries AS (
    SELECT lower(rtrim(pol_num, ' ')) AS number, lower(rtrim(amt_type, ' ')) AS kind, amt, gross, net,
           CASE WHEN lower(rtrim(data_source, ' ')) IS DISTINCT FROM 'bus' THEN 'other_source'
                WHEN d_book IS NULL THEN 'no_date'
                WHEN d_book > TIMESTAMP '2024-06-01' THEN 'after_cutoff'
                WHEN known.policy_key IS NULL THEN 'unknown_policy'
                WHEN printed.policy_key IS NULL THEN 'off_report'
                WHEN net IS NULL THEN 'without_net'
                ELSE 'reported' END AS outcome
    FROM fact_prem
    LEFT JOIN printed ON printed.policy_key = lower(rtrim(pol_num, ' '))
    LEFT JOIN (SELECT DISTINCT policy_key FROM {{policy_terms}}) known
           ON known.policy_key = lower(rtrim(pol_num, ' '))
    WHERE kind IN ('premium', 'add_ded')
), marked AS (
    SELECT *, outcome IN ('without_net', 'reported')
              AND row_number() OVER (PARTITION BY outcome, number) = 1 AS counts
    FROM entries
)
SELECT outcome, count(kind) AS entries, count(DISTINCT number) AS policies,
       coalesce(sum(amt) FILTER (kind = 'premium'), 0) AS premium,
       coalesce(sum(amt) FILTER (kind = 'add_ded'), 0) AS add_ded,
       coalesce(sum(gross) FILTER (counts), 0) AS report_gross,
       coalesce(sum(net) FILTER (counts), 0) AS report_net
FROM unnest(['other_source', 'no_date', 'after_cutoff', 'unknown_policy', 'off_report',
             'without_net', 'reported']) outcomes(outcome)
LEFT JOIN marked USING (outcome)
GROUP BY outcome
