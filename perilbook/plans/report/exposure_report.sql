-- The insured locations of the policies in force, with their limits, deductibles and premium.
WITH printed AS (
    SELECT s.* REPLACE (
               left(s.Occupancy_Type, 30) AS Occupancy_Type,
               s.Policy_Deductible::DECIMAL(18,0) AS Policy_Deductible,
               if(lower(rtrim(s.Product, ' ')) = 'jewelers block' AND coalesce(s.Contents, 0) = 0,
                  s.Policy_Limit, s.Contents) AS Contents,
               a.eq_limit AS EQ_Limit,
               s.EQ_Deductible::DECIMAL(18,0) AS EQ_Deductible,
               a.ws_limit AS WS_Limit,
               s.WS_Deductible::DECIMAL(18,0) AS WS_Deductible,
               max(s.Flood_Limit) OVER (PARTITION BY s.location_ID) AS Flood_Limit,
               s.Flood_Deductible::DECIMAL(18,0) AS Flood_Deductible
           )
    FROM {{exposure_staging_table}} s
    LEFT JOIN {{location_property_max}} a ON a.location_id = s.location_ID
    WHERE s.Effective_Date <= DATE '2024-06-01' AND s.Expiration_Date >= DATE '2024-06-01'
      AND lower(rtrim(s.Product, ' ')) <> 'specie'
)
SELECT DISTINCT * RENAME (WS_Deductible AS "WS Deductible") FROM printed
