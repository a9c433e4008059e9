WITH preys AS (SELECT study_id, prey, list(bait) AS holders FROM {{prey_sets}} GROUP BY ALL)
SELECT study_id, prey, list(list_contains(holders, bait)::INT ORDER BY bait) AS flags,
       len(holders)::INT AS degree
FROM preys JOIN {{listed_baits}} USING (study_id)
GROUP BY study_id, prey, holders
