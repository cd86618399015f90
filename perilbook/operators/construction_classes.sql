-- The standard construction classes.
SELECT * FROM (VALUES
    (1, 'Frame'), (2, 'Joisted Masonry'), (3, 'Noncombustible'), (4, 'Masonry Noncombustible'),
    (5, 'Modified Fire Resistive'), (6, 'Fire Resistive')
) classes(code, name)
