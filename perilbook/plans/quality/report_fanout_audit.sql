-- The locations that the report lists more than once, and what multiplies them.
SELECT location_ID AS location_id, count(*) AS report_rows,
       count(DISTINCT row(Street, City, State, Postal_Code, Country_Code)) AS addresses,
       count(DISTINCT row(Year_Built, Number_of_Stories, Occupancy_Type, Construction_Type,
                          Construction_Type_Code)) AS buildings,
       count(DISTINCT row(Effective_Date, Expiration_Date, Product, Underwriter, Policy_Limit,
                          Excess)) AS details,
       count(DISTINCT row(Part_of_Limit)) AS shares,
       count(DISTINCT row(Include_Terror, Include_TRIA)) AS flags
FROM {{exposure_report}}
WHERE location_ID IS NOT NULL
GROUP BY location_ID
HAVING count(*) >= 2
