-- The few street addresses that make up at least share of all addresses ever recorded.
SELECT street_key, postal_key, count(*) AS occurrences,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM {{address_keys}}
GROUP BY street_key, postal_key
QUALIFY occurrences * 1000 >= total_rows
