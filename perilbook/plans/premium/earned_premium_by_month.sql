-- Earned premium per product and calendar month, spread evenly over the days of each term.
WITH months AS (
    SELECT *, abs(premium * 10000)::HUGEINT AS units,
           unnest(range(date_trunc('month', term_start), term_end, INTERVAL 1 MONTH))::DATE AS month
    FROM {{priced_terms}}
    WHERE premium IS NOT NULL
), earned AS (
    SELECT product, month, sign(premium) AS direction,
           (2 * units * greatest(month - term_start, 0) + term_days) // (2 * term_days) AS opening,
           (2 * units * least(last_day(month) + 1 - term_start, term_days) + term_days)
               // (2 * term_days) AS closing
    FROM months
)
SELECT product, month, count(*) AS policies,
       sum(direction * (closing - opening))::DECIMAL(33,0) * 0.0001 AS earned
FROM earned
GROUP BY product, month
