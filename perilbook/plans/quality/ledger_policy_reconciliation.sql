-- Reconcile policy numbers between the policy system, the ledger and finance's book.
WITH policies AS (SELECT policy_key, count(*) AS ids FROM {{policy_terms}} GROUP BY ALL),
book AS (SELECT DISTINCT lower(rtrim(policy_number, ' ')) AS policy_key, true AS listed FROM v_bus),
ledger AS (
    SELECT policy_key, count(*) AS entries, sum(amt) FILTER (entry_type = 'premium') AS premium
    FROM {{ledger_entries}}
    WHERE d_book <= TIMESTAMP '2024-06-01'
    GROUP BY ALL
)
SELECT policy_key, coalesce(ids, 0) AS policy_ids, coalesce(listed, false) AS in_book,
       coalesce(entries, 0) AS ledger_rows, premium AS gross_premium,
       CASE WHEN ids IS NULL THEN 'no_policy' WHEN entries IS NULL THEN 'no_ledger'
            WHEN listed IS NULL THEN 'not_in_book' ELSE 'matched' END AS status
FROM policies
FULL JOIN book USING (policy_key)
FULL JOIN ledger USING (policy_key)
WHERE policy_key IS NOT NULL
