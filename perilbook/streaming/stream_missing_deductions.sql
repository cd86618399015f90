-- Keep open_postings current: the premium postings that have no deduction yet.
WITH entries AS (
    SELECT * FROM {{ledger_entries}}
    WHERE policy_key IS NOT NULL AND d_book IS NOT NULL AND amt IS NOT NULL
)
SELECT policy_key, d_book, count(*) AS entries, sum(amt) AS premium
FROM (FROM entries WHERE entry_type = 'premium')
ANTI JOIN (FROM entries WHERE entry_type = 'add_ded') USING (policy_key, d_book)
GROUP BY policy_key, d_book
