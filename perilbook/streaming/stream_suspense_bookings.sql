-- Append the bookings that match no policy, or none of its terms, to suspense_bookings.
WITH terms AS {{policy_terms}}
SELECT pol_num, amt, d_book, amt_type,
       if(EXISTS (FROM terms t WHERE t.policy_key = e.policy_key), 'outside_term', 'unknown_policy')
           AS reason
FROM {{ledger_entries}} e
WHERE NOT EXISTS (
    FROM terms t
    WHERE t.policy_key = e.policy_key
      AND e.d_book::DATE BETWEEN t.effective_date AND t.expiration_date
)
