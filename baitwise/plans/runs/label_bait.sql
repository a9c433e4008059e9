SELECT DISTINCT study_id, run, '[INSERT BAIT]' AS bait
FROM peptide_report
WHERE PRESENT(run) IS NOT NULL
