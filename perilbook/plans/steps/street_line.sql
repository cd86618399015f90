-- Every address's street and suite on one line.
SELECT parent_id AS location_id, street || concat(' ', suite) AS street FROM postal_address
