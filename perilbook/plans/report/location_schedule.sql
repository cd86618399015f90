-- Each policy's remaining locations with address, building classes and personal terror flag.
SELECT DISTINCT policy_number, location_number, location_id,
       street || ' ' || coalesce(suite, '') AS street, city, state, postal_code, country_code,
       year_built, number_of_stories,
       if(occupancy_code = 100, occupancy_text, o.name) AS occupancy_type,
       if(construction_code = 100, construction_text, c.name) AS construction_type,
       construction_code AS construction_type_code,
       if(regexp_matches(lower(policy_number), '^(bfaj|bfpc|bjbp|baps)'), 'Y', 'N')
           AS personal_terror
FROM {{distinct_locations}}
LEFT JOIN {{occupancy_classes}} o ON o.code = occupancy_code
LEFT JOIN {{construction_classes}} c ON c.code = construction_code
