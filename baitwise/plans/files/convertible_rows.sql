-- The sound report files in the shape of a report table. A file without rows has one of nulls.
SELECT file_id AS study_id, run, accession, weight, quantity, NULL AS peptide, NULL AS received_at
FROM {{check_report_files}} LEFT JOIN {{load_report_files}} USING (file_id)
WHERE status = 'ok'
