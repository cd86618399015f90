-- Whether each policy's number carries personal terrorism cover.
SELECT policy_id, policy_number,
       if(regexp_matches(lower(policy_number), '^(bfaj|bfpc|bjbp|baps)'), 'Y', 'N')
           AS personal_terror
FROM insurance_policy
