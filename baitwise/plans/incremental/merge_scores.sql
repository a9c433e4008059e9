SELECT *, min(scored_at) OVER w AS first_scored_at, IS_HIT(score) AS is_hit
FROM {{complete_scores}}
WINDOW w AS (PARTITION BY study_id, bait, prey)
QUALIFY row_number() OVER (w ORDER BY scored_at DESC, score DESC) = 1
