SELECT study_id, bait, prey, score
FROM bait_scores JOIN {{listed_baits}} USING (study_id, bait)
WHERE IS_HIT(score)
