-- The report after each run that was exported again has been replaced by its highest revision.
WITH highest AS (
    SELECT study_id, run, max(revision) AS revision FROM report_revisions
    WHERE PRESENT(run) IS NOT NULL
    GROUP BY study_id, run
)
SELECT * FROM peptide_report ANTI JOIN highest USING (study_id, run)
UNION ALL BY NAME
SELECT * EXCLUDE (revision) FROM report_revisions SEMI JOIN highest USING (study_id, run, revision)
