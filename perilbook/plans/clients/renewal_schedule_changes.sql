-- Each renewal's locations matched one to one with the expiring term's, most similar streets first.
WITH RECURSIVE scheduled AS (
    SELECT c.policy_id, c.predecessor_id, l.policy_id = c.predecessor_id AS is_old,
           l.policy_risk_location_id AS id, m.contents
    FROM {{renewal_chains}} c
    JOIN insurance_policy p USING (policy_id)
    JOIN policy_risk_location l ON l.policy_id IN (c.policy_id, c.predecessor_id)
    JOIN {{location_property_max}} m ON m.location_id = l.policy_risk_location_id
    WHERE c.predecessor_id IS NOT NULL
      AND coalesce(l.removed_from_policy_date > p.effective_date::DATE, true)
), streets AS (
    SELECT policy_id, is_old, id, lower(rtrim(street, ' ')) AS folded,
           list_distinct([substr(folded, place, 3) FOR place IN range(1, length(folded) - 1)]) AS grams
    FROM scheduled JOIN postal_address ON parent_id = id
    WHERE length(folded) >= 3
), pairs AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY similarity DESC, old_id, new_id) AS turn
    FROM (SELECT policy_id, a.id AS old_id, b.id AS new_id,
                 max(len(list_intersect(a.grams, b.grams)) / list_unique(a.grams || b.grams)) AS similarity
          FROM streets a JOIN streets b USING (policy_id)
          WHERE a.is_old AND NOT b.is_old
          GROUP BY ALL)
    WHERE similarity >= 0.5
), walk AS (
    SELECT policy_id, turn, [old_id, new_id] AS taken FROM pairs WHERE turn = 1
    UNION ALL
    SELECT policy_id, min(p.turn), taken || arg_min([old_id, new_id], p.turn)
    FROM walk JOIN pairs p USING (policy_id)
    WHERE NOT list_has_any(taken, [old_id, new_id])
    GROUP BY policy_id, taken
), matches AS (
    SELECT * FROM pairs SEMI JOIN walk USING (policy_id, turn)
), renewed AS (
    SELECT s.*, m.old_id, m.similarity
    FROM scheduled s LEFT JOIN matches m ON m.policy_id = s.policy_id AND m.new_id = s.id
    WHERE NOT s.is_old
)
SELECT coalesce(n.policy_id, o.policy_id) AS policy_id,
       coalesce(n.predecessor_id, o.predecessor_id) AS predecessor_id,
       n.id AS location_id, o.id AS previous_location_id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'dropped' ELSE 'kept' END AS movement,
       n.similarity, n.contents, o.contents AS previous_contents
FROM renewed n
FULL JOIN (FROM scheduled WHERE is_old) o ON o.policy_id = n.policy_id AND o.id = n.old_id
