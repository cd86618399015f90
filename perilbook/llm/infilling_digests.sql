-- Where every document is cut for infilling, with digests of the outcome and of the text itself.
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
           [('0x' || substr(sha256('1:' || doc_id), place, 8))::BIGINT
            FOR place IN [1, 9, 17, 25]] AS draws
    FROM documents
), cut AS (
    SELECT *,
           least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
           '<P>' || substr(whole, 1, low) AS prefix,
           '<M>' || substr(whole, low + 1, high - low) AS middle,
           '<S>' || substr(whole, high + 1) AS suffix,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
                WHEN draws[4] % 100 < 20 THEN 'spm'
                ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, low) AS prefix_chars,
       if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle
                        WHEN 'spm' THEN suffix || prefix || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
