-- Store the report for every month start of a period, and return control totals per month.
WITH months AS (
    SELECT instant::DATE AS as_of_date
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)
        c(instant)
), schedule AS (
    SELECT DISTINCT lower(rtrim(policy_number, ' ')) AS policy_key, policy_number, location_id,
           removed_from_policy_date AS removed, street || concat(' ', suite), city, state,
           postal_code, country_code, year_built, number_of_stories,
           left(if(occupancy_code = 100, occupancy_text, o.name), 30),
           construction_code, if(construction_code = 100, construction_text, NULL)
    FROM {{location_spine}}
    LEFT JOIN {{occupancy_classes}} o ON o.code = occupancy_code
), numbers AS (
    SELECT as_of_date, policy_key, count(*) AS report_rows,
           count(DISTINCT location_id) AS locations,
           sum(if(lower(rtrim(product, ' ')) = 'jewelers block' AND coalesce(contents, 0) = 0,
                  policy_limit, contents)) AS contents
    FROM schedule
    JOIN {{policy_details}} USING (policy_key)
    LEFT JOIN {{quota_share}} USING (policy_key)
    LEFT JOIN {{default_flags}} USING (policy_key)
    LEFT JOIN {{location_property_max}} USING (location_id)
    JOIN months ON as_of_date BETWEEN effective_date AND expiration_date
    WHERE lower(rtrim(product, ' ')) <> 'specie' AND coalesce(removed > as_of_date, true)
    GROUP BY as_of_date, policy_key
), premiums AS (
    SELECT as_of_date, policy_key, sum(amt) AS gross
    FROM {{ledger_entries}}
    JOIN months ON d_book <= as_of_date
    WHERE entry_type = 'premium'
    GROUP BY as_of_date, policy_key
)
SELECT as_of_date, coalesce(sum(report_rows), 0)::BIGINT AS report_rows,
       count(policy_key) AS policies, coalesce(sum(locations), 0)::BIGINT AS locations,
       sum(contents) AS contents_total, sum(gross) AS gross_premium
FROM months
LEFT JOIN numbers USING (as_of_date)
LEFT JOIN premiums USING (as_of_date, policy_key)
GROUP BY as_of_date
