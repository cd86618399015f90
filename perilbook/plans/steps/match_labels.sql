-- The deductibles whose description marks them as one peril's, by default earthquake.
SELECT * FROM policy_deductible_sir
WHERE lower(rtrim(description, ' ')) IN ('earthquake', 'california earthquake')
