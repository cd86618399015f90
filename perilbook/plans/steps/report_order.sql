-- The policy number and location of every report row, in printed order.
SELECT Policy_Number, Location_Number, location_ID
FROM {{exposure_report}}
ORDER BY lower(rtrim(Policy_Number, ' ')), Location_Number NULLS FIRST, location_ID NULLS FIRST
