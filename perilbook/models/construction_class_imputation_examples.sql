-- The rows, roles and labels of the construction class model.
WITH coded AS (
    SELECT policy_risk_location_id AS location_id,
           list(DISTINCT construction_class_type_id)
               FILTER (construction_class_type_id BETWEEN 1 AND 6) AS codes
    FROM policy_risk_location_building
    WHERE policy_risk_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT location_id, if(len(codes) = 1, if(location_id % 5 = 0, 'test', 'train'), 'score') AS role,
       if(len(codes) = 1, codes[1], NULL) AS known_code
FROM coded
