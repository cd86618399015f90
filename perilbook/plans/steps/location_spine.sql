-- Every policy with its locations, addresses and buildings as stored, repeats included.
SELECT l.policy_risk_location_id AS location_id, p.policy_number, l.sequence AS location_number,
       a.suite, a.street, a.city, a.state_abbreviation AS state, a.postal_code, a.country_code,
       b.year_built, b.number_of_stories, b.description,
       b.construction_class_type_id AS construction_code,
       b.construction_class_custom_description AS construction_text,
       b.occupancy_class_type_id AS occupancy_code,
       b.occupancy_class_custom_description AS occupancy_text,
       l.removed_from_policy_date
FROM insurance_policy p
LEFT JOIN policy_risk_location l USING (policy_id)
LEFT JOIN policy_risk_location_building b USING (policy_risk_location_id)
LEFT JOIN postal_address a ON a.parent_id = l.policy_risk_location_id
