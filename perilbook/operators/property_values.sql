-- Every non-null property value with its folded name, and its whole amount if it is a plain number.
SELECT v.instance_id AS location_id, lower(rtrim(d.label, ' ')) AS property, v.property_value,
       CASE WHEN regexp_full_match(v.property_value, ' *[+-]?[0-9]*\.?[0-9]* *')
             AND regexp_matches(v.property_value, '[0-9]')
            THEN TRY_CAST(trim(v.property_value, ' ') AS DECIMAL(18,0)) END AS amount
FROM custom_property v
JOIN code_list d
  ON d.list_name = 'custom_property_definition' AND d.code_id = v.custom_property_definition_id
WHERE v.property_value IS NOT NULL
