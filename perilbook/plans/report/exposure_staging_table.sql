-- Rebuild the staging table of all policies under name, and return it read back.
WITH schedule AS (
    SELECT *, lower(rtrim(policy_number, ' ')) AS policy_key FROM {{location_schedule}}
)
SELECT DISTINCT
       policy_number AS Policy_Number, insured_name AS Insured_Name,
       effective_date AS Effective_Date, expiration_date AS Expiration_Date,
       product AS Product, underwriter AS Underwriter,
       location_number AS Location_Number, location_id AS location_ID,
       street AS Street, city AS City, state AS State,
       postal_code AS Postal_Code, country_code AS Country_Code,
       year_built AS Year_Built, number_of_stories AS Number_of_Stories,
       occupancy_type AS Occupancy_Type, construction_type AS Construction_Type,
       construction_type_code AS Construction_Type_Code, 'USD' AS Currency,
       policy_limit AS Policy_Limit, part_of_limit AS Part_of_Limit, excess AS Excess,
       policy_deductible AS Policy_Deductible,
       gross_policy_premium AS Gross_Policy_Premium, net_policy_premium AS Net_Policy_Premium,
       contents AS Contents, eq_text AS EQ_Limit, eq_deductible AS EQ_Deductible,
       ws_text AS WS_Limit, ws_deductible AS WS_Deductible,
       flood_limit AS Flood_Limit, flood_deductible AS Flood_Deductible,
       coalesce(include_terror, 'N') AS Include_Terror, coalesce(include_tria, 'N') AS Include_TRIA,
       personal_terror AS Personal_Terror
FROM schedule
LEFT JOIN {{policy_details}} USING (policy_key)
LEFT JOIN {{net_premium}} USING (policy_key)
LEFT JOIN {{peril_deductibles}} USING (policy_key)
LEFT JOIN {{quota_share}} USING (policy_key)
LEFT JOIN {{default_flags}} USING (policy_key)
LEFT JOIN {{location_property_max}} USING (location_id)
LEFT JOIN {{flood_limit_values}} USING (location_id)
