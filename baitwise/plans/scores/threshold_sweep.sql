WITH grid AS (
    SELECT study_id, unnest(range(50, 100, 5))::INT AS threshold_pct
    FROM (SELECT DISTINCT study_id FROM bait_scores)
),
passing AS (
    SELECT study_id, threshold_pct, bait, prey,
           count(*) OVER (PARTITION BY study_id, threshold_pct, prey) AS holders
    FROM grid JOIN {{complete_scores}} USING (study_id)
    WHERE score >= threshold_pct::DOUBLE / 100
    GROUP BY study_id, threshold_pct, bait, prey
)
SELECT study_id, threshold_pct, count(bait) AS n_pairs, count(DISTINCT bait) AS n_baits,
       count(DISTINCT prey) AS n_preys, count(DISTINCT prey) FILTER (holders > 1) AS n_shared_preys
FROM grid LEFT JOIN passing USING (study_id, threshold_pct)
GROUP BY ALL
