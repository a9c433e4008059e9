SELECT least(bait, prey) AS protein_a, greatest(bait, prey) AS protein_b, max(score) AS best_score,
       count(DISTINCT study_id) AS n_studies, count(DISTINCT bait) = 2 AS reciprocal
FROM bait_scores
WHERE bait <> prey AND IS_HIT(score)
GROUP BY ALL
