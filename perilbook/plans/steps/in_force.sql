-- The policies whose term holds the report date.
SELECT * FROM {{term_dates}}
WHERE effective_date <= DATE '2024-06-01' AND expiration_date >= DATE '2024-06-01'
