SELECT study_id, bait, prey, max(score) AS best_score, count(*) AS n_hits
FROM {{significant_hits}}
GROUP BY ALL
