-- The policies whose product belongs on the report.
SELECT policy_id, policy_number, product_label AS product
FROM {{policy_terms}} p
WHERE p.product <> 'specie'
