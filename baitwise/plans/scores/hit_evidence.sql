WITH summary AS {{replicate_summary}},
pull_downs AS (SELECT DISTINCT study_id, bait, n_runs AS n FROM {{assigned_runs}})
SELECT study_id, bait, prey, best_score, gene, length,
       prey IN (SELECT accession FROM contaminants) AS is_contaminant,
       coalesce(n, 0) AS n_runs, coalesce(n_detected, 0) AS n_detected,
       coalesce(mean_quantity, 0) AS mean_quantity,
       CASE WHEN study_id IN (SELECT study_id FROM pull_downs WHERE bait = 'CONTROL')
            THEN coalesce(control, 0) END AS control_quantity
FROM {{prey_sets}}
LEFT JOIN (SELECT accession AS prey, gene FROM proteins) USING (prey)
LEFT JOIN (SELECT study_id, accession AS prey, length FROM {{mean_length}}) USING (study_id, prey)
LEFT JOIN pull_downs USING (study_id, bait)
LEFT JOIN summary USING (study_id, bait, prey)
LEFT JOIN (SELECT study_id, prey, mean_quantity AS control FROM summary WHERE bait = 'CONTROL')
     USING (study_id, prey)
WHERE prey IS NOT NULL
