-- Every pair of nearly equal insured names, which probably splits one client in two.
WITH names AS (
    SELECT DISTINCT lower(rtrim(name, ' ')) AS name FROM policy_insured
), trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, substr(name, unnest(range(1, length(name) - 1)), 3) AS trigram
          FROM names)
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams a
JOIN trigrams b ON a.trigram = b.trigram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING similarity >= 0.8
