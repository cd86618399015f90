-- The typed amounts that are not the default '0'.
SELECT * FROM {{location_properties}} WHERE NOT regexp_full_match(property_value, '0 *')
