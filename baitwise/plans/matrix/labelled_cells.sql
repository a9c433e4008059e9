-- The cells of the replaced rows, each with the latest bait of its run.
WITH replaced AS {{replaced_rows}},
cells AS (WITH peptide_report AS (FROM replaced) FROM {{protein_run_means}})
SELECT study_id, run, accession, mean_quantity, coalesce(bait, '[INSERT BAIT]') AS bait
FROM cells LEFT JOIN {{merge_bait_corrections}} USING (study_id, run)
