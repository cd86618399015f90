-- The policies whose locations may show a flood limit.
SELECT policy_id
FROM {{policy_terms}}
WHERE policy_key IN (SELECT lower(rtrim(policy_number, ' ')) FROM v_bus)
  AND policy_id IN (SELECT policy_id FROM {{labelled_limits}} WHERE is_defined)
