-- Every location once per state that it has an address in.
SELECT DISTINCT location_id, country, state FROM {{location_places}}
