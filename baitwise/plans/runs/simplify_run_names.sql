WITH renamed AS (
    SELECT study_id, run, replace(run, coalesce(run_prefix, ''), '') AS short_run,
           count(*) AS n_rows
    FROM peptide_report LEFT JOIN studies USING (study_id)
    WHERE PRESENT(run) IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY study_id, short_run) AS n_merged
FROM renamed
