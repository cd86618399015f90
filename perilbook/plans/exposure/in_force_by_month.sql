-- Policies, locations and contents in force at every month start of a period, per product.
SELECT instant::DATE AS as_of_date, p.product, count(DISTINCT p.policy_id) AS policies,
       count(l.location_id) FILTER (coalesce(l.removed > instant, true)) AS locations,
       sum(l.contents) FILTER (coalesce(l.removed > instant, true)) AS contents
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) c(instant)
JOIN {{policy_terms}} p ON instant BETWEEN p.effective_date AND p.expiration_date
LEFT JOIN {{valued_locations}} l USING (policy_id)
GROUP BY ALL
