-- Gross and net premium per policy number, as booked by 00:00 on the report date.
SELECT *, (gross_policy_premium - add_ded)::DECIMAL(19,4) AS net_policy_premium
FROM {{premium_totals}}
