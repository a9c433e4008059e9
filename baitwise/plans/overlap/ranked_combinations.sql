-- The exclusive intersections of the sets in the table kept.
WITH preys AS (SELECT study_id, prey, list(bait ORDER BY bait) AS holders FROM kept GROUP BY ALL)
SELECT study_id,
       row_number() OVER (PARTITION BY study_id
                          ORDER BY count(*) DESC, len(holders), holders)::INT AS size_rank,
       array_to_string(holders, '&') AS baits, len(holders)::INT AS degree, count(*) AS size,
       coalesce(string_agg(prey, ';' ORDER BY prey), '') AS preys, min(prey) AS first_prey
FROM preys
GROUP BY study_id, holders
