-- The entries of the reporting feed, with folded number and type.
SELECT *, lower(rtrim(pol_num, ' ')) AS policy_key, lower(rtrim(amt_type, ' ')) AS entry_type
FROM fact_prem
WHERE lower(rtrim(data_source, ' ')) = 'bus'
