-- Every building's occupancy class, cut to the width that the report prints.
SELECT * REPLACE (left(occupancy_type, 30) AS occupancy_type) FROM {{occupancy_type}}
