-- Policies, limits, premium and rate on line by product and power-of-ten band of the limit.
WITH numbers AS (
    SELECT * FROM {{policy_terms}}
    WHERE policy_key IS NOT NULL AND DATE '2024-06-01' BETWEEN effective_date AND expiration_date
    QUALIFY policy_id = max(policy_id) OVER (PARTITION BY policy_key)
), limited AS (
    SELECT product, limit_amount::DECIMAL(18,0) AS amount, coalesce(booked_premium, 0) AS gross
    FROM numbers
    JOIN {{greatest_policy_limit}} USING (policy_id)
    LEFT JOIN {{gross_premiums}} USING (policy_key)
)
SELECT product, (10 ** (length(amount::VARCHAR) - 1))::DECIMAL(18,0) AS band_floor,
       count(*) AS policies, sum(amount) AS total_limit, sum(gross) AS gross_premium,
       sum(gross)::DOUBLE / sum(amount)::DOUBLE AS rate_on_line
FROM limited
WHERE amount >= 1
GROUP BY ALL
