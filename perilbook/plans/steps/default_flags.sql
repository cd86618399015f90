-- Every policy number's Terrorism and TRIA flags as printed, 'N' where no limit answers.
WITH flags AS {{coverage_flags}}
SELECT DISTINCT p.policy_key, coalesce(terror.flag, 'N') AS include_terror,
       coalesce(tria.flag, 'N') AS include_tria
FROM {{policy_terms}} p
LEFT JOIN flags terror ON terror.policy_key = p.policy_key AND terror.coverage = 'Terrorism'
LEFT JOIN flags tria ON tria.policy_key = p.policy_key AND tria.coverage = 'TRIA'
WHERE p.policy_key IS NOT NULL
