SELECT bait, prey, study_id, score, scored_at
FROM {{complete_scores}}
WHERE IS_HIT(score)
QUALIFY row_number() OVER (PARTITION BY bait, prey ORDER BY scored_at, score DESC, study_id) = 1
