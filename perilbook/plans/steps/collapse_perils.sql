-- The peril amounts that remain once the staging rows in force have been merged.
SELECT Policy_Number, Location_Number, location_ID, EQ_Limit, EQ_Deductible, Flood_Limit
FROM {{exposure_report}}
