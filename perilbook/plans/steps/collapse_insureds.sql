-- The one name that the report prints for each set of details under a policy number.
SELECT *
FROM {{policy_details}}
WHERE DATE '2024-06-01' BETWEEN effective_date AND expiration_date
  AND lower(rtrim(product, ' ')) <> 'specie'
