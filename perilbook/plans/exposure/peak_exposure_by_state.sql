-- The earliest day on which each state held its most insured contents.
-- A peak can only begin on a day on which some location becomes live.
WITH stays AS (
    SELECT country, state, effective_date, expiration_date, removed,
           count(*) AS locations, sum(contents) AS contents
    FROM {{valued_locations}}
    JOIN {{location_states}} USING (location_id)
    WHERE contents > 0
    GROUP BY ALL
), daily AS (
    SELECT d.country, d.state, d.peak_day,
           sum(s.contents) AS peak_contents, sum(s.locations)::BIGINT AS locations
    FROM (SELECT DISTINCT country, state, effective_date AS peak_day FROM stays) d
    JOIN stays s
      ON s.country IS NOT DISTINCT FROM d.country AND s.state IS NOT DISTINCT FROM d.state
     AND d.peak_day BETWEEN s.effective_date AND s.expiration_date
    WHERE coalesce(s.removed > d.peak_day, true)
    GROUP BY ALL
)
SELECT * FROM daily
QUALIFY row_number() OVER (PARTITION BY country, state ORDER BY peak_contents DESC, peak_day) = 1
