-- Every building's construction class by name.
SELECT policy_risk_location_id AS location_id, construction_class_type_id AS construction_code,
       if(construction_code = 100, construction_class_custom_description, name) AS construction_type
FROM policy_risk_location_building
LEFT JOIN {{construction_classes}} ON code = construction_class_type_id
