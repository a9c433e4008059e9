WITH kept AS {{prey_sets}}
SELECT * EXCLUDE (first_prey) FROM {{ranked_combinations}}
