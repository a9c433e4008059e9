SELECT bait, prey, count(*) AS n_studies, count(*) FILTER (IS_HIT(best)) AS n_hit_studies,
       count(DISTINCT lab) FILTER (IS_HIT(best)) AS n_hit_labs, avg(best) AS mean_score
FROM (SELECT study_id, bait, prey, max(score) AS best FROM {{complete_scores}} GROUP BY ALL)
LEFT JOIN studies USING (study_id)
GROUP BY bait, prey
HAVING n_hit_studies > 0
