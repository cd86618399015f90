-- Land arriving entries in a table divided by booking month, setting unusable ones aside.
SELECT CASE WHEN regexp_full_match(coalesce(pol_num, ''), ' *') THEN 'no_number'
            WHEN d_book IS NULL THEN 'no_date'
            WHEN amt IS NULL THEN 'no_amount' ELSE 'accepted' END AS outcome,
       date_trunc('month', d_book)::DATE AS booking_month, count(*) AS entries, sum(amt) AS amount
FROM fact_prem
GROUP BY ALL
