WITH runs AS {{assigned_runs}}
SELECT accession, count(*) AS n_runs, count(DISTINCT study_id) AS n_studies,
       count(DISTINCT nullif(bait, 'CONTROL')) AS n_baits,
       count(*) FILTER (bait = 'CONTROL') AS n_control_runs,
       n_control_runs / (SELECT nullif(count(*), 0) FROM runs WHERE bait = 'CONTROL')
           AS control_frequency,
       accession IN (SELECT accession FROM contaminants) AS is_listed
FROM {{protein_run_means}} LEFT JOIN runs USING (study_id, run)
WHERE mean_quantity > 0
GROUP BY accession
