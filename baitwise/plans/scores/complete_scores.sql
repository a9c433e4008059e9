SELECT *
FROM bait_scores
WHERE bait IS NOT NULL AND prey IS NOT NULL AND NOT isnan(score)
