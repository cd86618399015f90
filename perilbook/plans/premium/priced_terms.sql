-- Each number's overall term, the product of its latest policy, and its premium.
SELECT policy_key, min(effective_date) AS term_start, max(expiration_date) AS term_end,
       term_end - term_start AS term_days, first(product ORDER BY policy_id DESC) AS product,
       premium, booked_premium
FROM {{policy_terms}}
JOIN {{gross_premiums}} USING (policy_key)
WHERE effective_date < expiration_date
GROUP BY policy_key, premium, booked_premium
