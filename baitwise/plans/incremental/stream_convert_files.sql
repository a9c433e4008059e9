WITH peptide_report AS {{convertible_rows}}
SELECT file_id, status,
       CASE WHEN status = 'ok' THEN count(DISTINCT accession) END AS n_preys,
       CASE WHEN status = 'ok' THEN count(DISTINCT run) END AS n_runs,
       CASE WHEN status = 'ok' THEN coalesce(sum(mean_quantity), 0) END AS total_quantity
FROM {{check_report_files}} LEFT JOIN {{protein_run_means}} ON study_id = file_id
GROUP BY file_id, status
