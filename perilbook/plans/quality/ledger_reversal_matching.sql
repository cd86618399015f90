-- Pair each negative ledger entry with a positive one that it cancels, one to one.
WITH numbered AS (
    SELECT policy_key, entry_type, abs(amt) AS amount, amt, d_book,
           row_number() OVER (PARTITION BY policy_key, entry_type, amt ORDER BY d_book)
               AS pair_number
    FROM {{ledger_entries}}
    WHERE policy_key IS NOT NULL AND entry_type IS NOT NULL AND d_book IS NOT NULL
)
SELECT policy_key, entry_type AS amt_type, amount, pair_number,
       reversal.d_book AS reversed_at, original.d_book AS original_at
FROM (FROM numbered WHERE amt < 0) reversal
LEFT JOIN (FROM numbered WHERE amt > 0) original USING (policy_key, entry_type, amount, pair_number)
