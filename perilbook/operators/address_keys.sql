-- Street and postal code without case or spaces, for the addresses that have both.
SELECT parent_id AS location_id, lower(replace(street, ' ', '')) AS street_key,
       lower(replace(postal_code, ' ', '')) AS postal_key
FROM postal_address
WHERE street_key <> '' AND postal_key <> ''
