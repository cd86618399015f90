-- For each ledger number that no policy has, the policy numbers one keystroke away.
WITH known AS (
    SELECT DISTINCT policy_key FROM {{policy_terms}} WHERE policy_key <> ''
), unknown AS (
    SELECT lower(rtrim(pol_num, ' ')) AS ledger_key, count(*) AS entries,
           sum(amt) FILTER (lower(rtrim(amt_type, ' ')) = 'premium') AS premium
    FROM fact_prem
    WHERE lower(rtrim(data_source, ' ')) = 'bus' AND ledger_key <> ''
      AND ledger_key NOT IN (FROM known)
    GROUP BY ALL
), typed AS (
    SELECT ledger_key, left(ledger_key, place) || key || substr(ledger_key, place + 1 + skip) AS edit
    FROM unknown, range(length(ledger_key) + 1) places(place), range(2) skips(skip),
         (SELECT unnest(string_split(policy_key, '')) FROM known UNION SELECT '') keys(key)
)
SELECT ledger_key, entries, premium, count(DISTINCT edit) AS candidates,
       if(count(DISTINCT edit) = 1, min(edit), NULL) AS suggested_key
FROM unknown
LEFT JOIN (FROM typed WHERE edit IN (FROM known)) USING (ledger_key)
GROUP BY ALL
