-- The rows, roles and labels of the contents model.
SELECT location_id, if(contents > 0, if(location_id % 5 = 0, 'test', 'train'), 'score') AS role,
       contents
FROM {{location_property_max}}
