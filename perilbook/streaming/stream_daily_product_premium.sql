-- Keep daily_product_premium current: premium written and returned per product and day.
WITH latest AS (
    SELECT * FROM {{policy_terms}} QUALIFY policy_id = max(policy_id) OVER (PARTITION BY policy_key)
)
SELECT d_book::DATE AS booking_day, product, count(*) AS entries,
       coalesce(sum(amt) FILTER (amt > 0), 0) AS written,
       coalesce(sum(amt) FILTER (amt < 0), 0) AS returned
FROM {{ledger_entries}}
LEFT JOIN latest USING (policy_key)
WHERE entry_type = 'premium' AND d_book IS NOT NULL
GROUP BY ALL
