SELECT study_id, prey, length, runs, quantities
FROM {{rename_prey}}
ORDER BY study_id, prey
