-- What the insurer would pay if one peril destroyed everything the report lists in a state.
WITH exposed AS (
    SELECT lower(rtrim(Country_Code, ' ')) AS country, lower(rtrim(State, ' ')) AS state_key,
           lower(rtrim(Policy_Number, ' ')) AS policy_key, location_ID, Contents, Excess,
           Part_of_Limit, Policy_Limit, unnest(['earthquake', 'windstorm', 'flood']) AS peril,
           unnest([EQ_Limit, WS_Limit, Flood_Limit]) AS sublimit,
           unnest([EQ_Deductible, "WS Deductible", Flood_Deductible]) AS deductible
    FROM {{exposure_report}}
), locations AS (
    SELECT peril, country, state_key, policy_key, location_ID,
           CASE WHEN max(Contents) > 0 AND max(sublimit) > 0
                THEN least(max(Contents), max(sublimit)) END AS damage,
           max(deductible) AS deductible, max(Excess) AS excess,
           max(Part_of_Limit) AS share, max(Policy_Limit) AS cap
    FROM exposed
    GROUP BY ALL
), claims AS (
    SELECT peril, country, state_key, sum(damage) AS total_damage, max(cap)::DOUBLE AS cap,
           (sum(damage) - coalesce(max(deductible), 0) - coalesce(max(excess), 0))::DOUBLE
               * if(max(share) > 0, max(share), 100)::DOUBLE / 100 AS claim
    FROM locations
    GROUP BY peril, country, state_key, policy_key
)
SELECT peril, country, state_key AS state, count(*) AS policies, sum(total_damage) AS damage,
       sum(greatest(least(claim, cap), 0)) AS insured_loss
FROM claims
WHERE total_damage > 0
GROUP BY ALL
