SELECT study_id, bait, prey, size_rank
FROM {{prey_sets}} JOIN {{set_sizes}} USING (study_id, bait)
WHERE in_top_sets
