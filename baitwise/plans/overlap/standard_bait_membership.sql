SELECT prey, bool_or(bait = 'Bait1')::INT AS bait1, bool_or(bait = 'Bait2')::INT AS bait2,
       bool_or(bait = 'Bait3')::INT AS bait3, count(DISTINCT study_id) AS n_studies
FROM bait_scores
WHERE bait IN ('Bait1', 'Bait2', 'Bait3') AND IS_HIT(score)
GROUP BY prey
