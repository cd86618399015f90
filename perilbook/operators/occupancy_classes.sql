-- The standard occupancy classes.
SELECT * FROM (VALUES
    (1, 'Single Family Home'), (2, 'Co-Op/Condo'), (3, 'Museum'), (4, 'Exhibition Space'),
    (5, 'Fine Arts Storage'), (6, 'Warehouse'), (7, 'Gallery'), (8, 'Office'), (9, 'Retail'),
    (10, 'Wholesale')
) classes(code, name)
