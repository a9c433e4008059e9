WITH members AS (
    SELECT DISTINCT file_id AS study_id, bait, prey
    FROM {{load_score_files}}
    WHERE bait IS NOT NULL AND IS_HIT(score)
)
SELECT study_id AS file_id, size_rank, baits, degree, size
FROM {{chart_bars}}
