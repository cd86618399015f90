-- Explain the change between two reports as locations kept, added, expired and removed.
WITH compared AS (
    SELECT product, contents, expiration_date,
           DATE '2024-05-01' BETWEEN effective_date AND expiration_date
               AND coalesce(removed > TIMESTAMP '2024-05-01', true) AS earlier,
           DATE '2024-06-01' BETWEEN effective_date AND expiration_date
               AND coalesce(removed > TIMESTAMP '2024-06-01', true) AS later
    FROM {{valued_locations}}
)
SELECT product,
       CASE WHEN earlier AND later THEN 'kept' WHEN later THEN 'added'
            WHEN expiration_date < DATE '2024-06-01' THEN 'expired' ELSE 'removed' END AS movement,
       count(*) AS locations, sum(contents) AS contents
FROM compared
WHERE earlier OR later
GROUP BY ALL
