-- Every ledger entry with the first day of its booking month.
SELECT * EXCLUDE (d_load), date_trunc('month', d_book)::DATE AS booking_month FROM fact_prem
