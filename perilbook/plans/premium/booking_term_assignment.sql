-- Assign each premium booking to one term of its number, and show what fell outside that term.
WITH bookings AS (
    SELECT row_number() OVER () AS entry, policy_key, d_book::DATE AS booked, amt
    FROM {{ledger_entries}}
    WHERE entry_type = 'premium' AND d_book IS NOT NULL AND amt IS NOT NULL
), assigned AS (
    SELECT policy_id, amt,
           CASE WHEN booked < effective_date THEN 'before'
                WHEN booked > expiration_date THEN 'after' ELSE 'in' END AS timing
    FROM bookings
    JOIN {{policy_terms}} USING (policy_key)
    WHERE effective_date IS NOT NULL AND expiration_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entry
        ORDER BY effective_date > booked, abs(booked - effective_date), policy_id DESC
    )
)
SELECT policy_id, count(*) AS entries, sum(if(timing = 'before', amt, 0)) AS before_term,
       sum(if(timing = 'in', amt, 0)) AS in_term, sum(if(timing = 'after', amt, 0)) AS after_term
FROM assigned
GROUP BY policy_id
