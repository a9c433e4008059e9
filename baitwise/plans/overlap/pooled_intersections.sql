WITH kept AS (
    SELECT DISTINCT 0 AS study_id, bait, prey FROM bait_scores
    WHERE bait IS NOT NULL AND IS_HIT(score)
)
SELECT size_rank, baits, degree, size
FROM {{ranked_combinations}}
WHERE size_rank <= 40
