WITH first_cells AS {{protein_run_means}},
latest AS (
    SELECT study_id, run, max(revision) AS revision FROM report_revisions GROUP BY study_id, run
),
new_cells AS (
    WITH peptide_report AS (
        SELECT * FROM report_revisions JOIN latest USING (study_id, run, revision)
    )
    SELECT * FROM {{protein_run_means}}
)
SELECT *, NULL::INT AS revision, 'kept' AS outcome
FROM first_cells ANTI JOIN latest USING (study_id, run)
UNION ALL
SELECT n.*, revision, CASE WHEN f.n_observations IS NULL THEN 'inserted' ELSE 'updated' END
FROM new_cells n JOIN latest USING (study_id, run)
LEFT JOIN first_cells f USING (study_id, run, accession)
