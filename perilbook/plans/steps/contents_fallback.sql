-- Each reported location's contents as typed, and as printed beside each policy limit.
SELECT DISTINCT location_ID AS location_id, Product AS product, Policy_Limit AS policy_limit,
       s.Contents AS typed_contents,
       if(lower(rtrim(Product, ' ')) = 'jewelers block' AND coalesce(s.Contents, 0) = 0,
          Policy_Limit, s.Contents) AS contents
FROM {{exposure_staging_table}} s
WHERE DATE '2024-06-01' BETWEEN Effective_Date AND Expiration_Date
  AND lower(rtrim(Product, ' ')) <> 'specie'
