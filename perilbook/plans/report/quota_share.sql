-- The insurer's percentage of each policy limit that it shares with other insurers.
-- Integer arithmetic, because DuckDB divides decimals as floating-point numbers.
WITH scaled AS (
    SELECT policy_key, (amount::DECIMAL(30,4) * 10000)::HUGEINT AS part,
           (full_quota_amount::DECIMAL(30,4) * 10000)::HUGEINT AS whole
    FROM {{quota_limits}}
), rounded AS (
    SELECT policy_key,
           CASE WHEN coalesce(whole, 0) = 0 THEN 0
                ELSE sign(part) * sign(whole)
                     * ((abs(part) * 200000000 + abs(whole)) // (abs(whole) * 2)) END AS millionths
    FROM scaled
)
SELECT DISTINCT policy_key,
       (TRY_CAST(millionths AS DECIMAL(19,0)) * 0.000001)::DECIMAL(19,6) AS part_of_limit
FROM rounded
