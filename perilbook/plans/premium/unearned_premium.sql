-- Split each policy number's booked premium into the earned share and the unearned reserve.
WITH elapsed AS (
    SELECT *, (booked_premium * 10000)::HUGEINT
              * least(greatest(DATE '2024-06-01' - term_start, 0), term_days) AS unit_days
    FROM {{priced_terms}}
    WHERE booked_premium IS NOT NULL
)
SELECT policy_key, term_start, term_end, booked_premium AS gross_premium,
       (sign(unit_days) * ((2 * abs(unit_days) + term_days) // (2 * term_days)))::DECIMAL(33,0)
           * 0.0001 AS earned,
       booked_premium - earned AS unearned
FROM elapsed
