WITH cells AS {{protein_run_means}},
dated AS (
    SELECT study_id, run, min(acquired_at) AS acquired_at FROM peptide_report
    WHERE PRESENT(run) IS NOT NULL AND acquired_at IS NOT NULL
    GROUP BY study_id, run
),
turns AS (
    SELECT study_id, run, bait, lag(run) OVER w AS previous_run, lag(bait) OVER w AS accession
    FROM dated LEFT JOIN {{assigned_runs}} USING (study_id, run)
    WINDOW w AS (PARTITION BY study_id ORDER BY acquired_at, run)
)
SELECT study_id, run, previous_run, accession AS carried_bait, mean_quantity AS quantity,
       coalesce(earlier, 0) AS previous_quantity
FROM turns JOIN cells USING (study_id, run, accession)
LEFT JOIN (SELECT study_id, run AS previous_run, accession, mean_quantity AS earlier FROM cells)
     USING (study_id, previous_run, accession)
WHERE accession <> 'CONTROL' AND bait IS DISTINCT FROM accession AND mean_quantity > 0
