-- The amounts that were typed for the locations of existing policies, by property name.
SELECT location_id, property, property_value FROM {{whole_amounts}}
