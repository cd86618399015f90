-- Keep repeated_bookings current: the entries that arrived more than once.
SELECT policy_key, entry_type AS amt_type, d_book, amt, count(*) AS copies,
       sum(amt) - amt AS excess_amount, min(d_load) AS first_loaded, max(d_load) AS last_loaded
FROM {{ledger_entries}}
WHERE policy_key IS NOT NULL AND entry_type IS NOT NULL AND d_book IS NOT NULL AND amt IS NOT NULL
GROUP BY policy_key, entry_type, d_book, amt
HAVING count(*) >= 2
