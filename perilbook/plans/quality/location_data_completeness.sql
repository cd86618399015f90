-- Per underwriter, how many live locations have a usable address, building data and contents.
SELECT underwriter_id, count(*) AS locations,
       count(*) FILTER (location_id IN (
           SELECT parent_id FROM postal_address
           WHERE regexp_matches(street, '[^ ]') AND regexp_matches(postal_code, '[^ ]')
       )) AS with_address,
       count(*) FILTER (location_id IN (
           SELECT policy_risk_location_id FROM policy_risk_location_building
           WHERE year_built BETWEEN 1000 AND 2024
       )) AS with_year,
       count(*) FILTER (location_id IN (
           SELECT policy_risk_location_id FROM policy_risk_location_building
           WHERE construction_class_type_id BETWEEN 1 AND 6
              OR construction_class_type_id = 100
                 AND construction_class_custom_description IS NOT NULL
       )) AS with_construction,
       count(*) FILTER (location_id IN (
           SELECT policy_risk_location_id FROM policy_risk_location_building
           WHERE occupancy_class_type_id BETWEEN 1 AND 10
              OR occupancy_class_type_id = 100 AND occupancy_class_custom_description IS NOT NULL
       )) AS with_occupancy,
       count(*) FILTER (contents > 0) AS with_contents
FROM {{live_locations}}
GROUP BY underwriter_id
