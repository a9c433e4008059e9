WITH timed AS (
    SELECT *, min(scored_at) OVER w AS first_at, max(scored_at) OVER w AS last_at
    FROM {{complete_scores}}
    WINDOW w AS (PARTITION BY study_id)
),
pairs AS (
    SELECT study_id, bait, prey, max(score) FILTER (scored_at = first_at) AS first_score,
           max(score) FILTER (scored_at = last_at) AS last_score
    FROM timed
    GROUP BY ALL
)
SELECT *, CASE WHEN IS_HIT(last_score) THEN 'gained' ELSE 'lost' END AS outcome
FROM pairs
WHERE coalesce(IS_HIT(first_score), false) <> coalesce(IS_HIT(last_score), false)
