WITH kept AS (SELECT * FROM {{merge_scores}} WHERE is_hit)
SELECT study_id, first_prey, baits, degree, size
FROM {{ranked_combinations}}
