-- The rows, roles and labels of the occupancy model.
SELECT DISTINCT policy_risk_location_id AS location_id, occupancy_class_type_id AS occupancy_code,
       lower(rtrim(if(occupancy_code = 100, occupancy_class_custom_description, description), ' '))
           AS wording,
       if(occupancy_code = 100, 'score', if(location_id % 5 = 0, 'test', 'train')) AS role
FROM policy_risk_location_building
WHERE location_id IS NOT NULL AND wording <> ''
  AND (occupancy_code BETWEEN 1 AND 10 OR occupancy_code = 100)
