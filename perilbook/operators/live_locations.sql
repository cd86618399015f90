-- The locations at risk on the report date.
SELECT *
FROM {{valued_locations}}
WHERE DATE '2024-06-01' BETWEEN effective_date AND expiration_date
  AND coalesce(removed > TIMESTAMP '2024-06-01', true)
