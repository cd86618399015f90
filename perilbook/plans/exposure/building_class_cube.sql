-- Live locations and contents by construction class, occupancy class and decade built.
WITH classes AS (
    SELECT location_id, contents, construction_class_type_id AS construction_code,
           occupancy_class_type_id AS occupancy_code,
           CASE WHEN year_built BETWEEN 1000 AND 2024 THEN year_built // 10 * 10 END AS decade
    FROM {{live_locations}}
    LEFT JOIN policy_risk_location_building ON policy_risk_location_id = location_id
), members AS (
    SELECT if(grouping(construction_code) = 0, 'c', '-')
               || if(grouping(occupancy_code) = 0, 'o', '-')
               || if(grouping(decade) = 0, 'd', '-') AS dimensions,
           construction_code, occupancy_code, decade, contents
    FROM classes
    GROUP BY location_id, contents, CUBE (construction_code, occupancy_code, decade)
)
SELECT dimensions, construction_code, occupancy_code, decade,
       count(*) AS locations, sum(contents) AS contents
FROM members
GROUP BY ALL
