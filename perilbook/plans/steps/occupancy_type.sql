-- Every building's occupancy class by name.
SELECT policy_risk_location_id AS location_id, occupancy_class_type_id AS occupancy_code,
       if(occupancy_code = 100, occupancy_class_custom_description, name) AS occupancy_type
FROM policy_risk_location_building
LEFT JOIN {{occupancy_classes}} ON code = occupancy_class_type_id
