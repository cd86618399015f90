-- The premium and deduction entries that count towards the report.
SELECT pol_num, amt, d_book, data_source, amt_type
FROM {{ledger_entries}}
WHERE entry_type IN ('premium', 'add_ded') AND d_book <= TIMESTAMP '2024-06-01'
