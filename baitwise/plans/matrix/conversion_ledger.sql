-- The ledger of a resumed conversion, but for the attempt, which depends on where it stopped.
WITH counted AS (SELECT study_id, count(*) AS n FROM peptide_report GROUP BY ALL),
shapes AS (
    SELECT study_id, count(DISTINCT accession) AS preys, count(DISTINCT run) AS runs,
           bool_or(run IN ('Prey', '#', 'Length', 'BaitSims')) AS reserved
    FROM {{protein_run_means}}
    GROUP BY ALL
),
settled AS (
    SELECT *, CASE WHEN n IS NULL THEN 'no_report'
                   WHEN study_id IN (SELECT study_id FROM {{arity_mismatches}})
                   THEN 'arity_mismatch'
                   WHEN reserved THEN 'reserved_run' ELSE 'converted' END AS status
    FROM (SELECT study_id FROM studies UNION SELECT study_id FROM counted)
    LEFT JOIN counted USING (study_id) LEFT JOIN shapes USING (study_id)
)
SELECT study_id, status, coalesce(n, 0) AS n_rows,
       CASE WHEN status = 'converted' THEN coalesce(preys, 0) END AS n_preys,
       CASE WHEN status = 'converted' THEN coalesce(runs, 0) END AS n_runs
FROM settled
