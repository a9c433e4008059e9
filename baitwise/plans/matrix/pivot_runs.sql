WITH cells AS {{protein_run_means}}
SELECT study_id, accession, list(run ORDER BY run) AS runs,
       list(coalesce(mean_quantity, 0) ORDER BY run) AS quantities
FROM (SELECT DISTINCT study_id, accession FROM cells)
JOIN (SELECT DISTINCT study_id, run FROM cells) USING (study_id)
LEFT JOIN cells USING (study_id, run, accession)
GROUP BY ALL
