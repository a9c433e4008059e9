WITH spaced AS (
    SELECT study_id, run, acquired_at,
           acquired_at > lag(acquired_at) OVER (PARTITION BY study_id ORDER BY acquired_at)
                         + INTERVAL 6 HOURS AS after_pause
    FROM peptide_report
    WHERE acquired_at IS NOT NULL AND PRESENT(run) IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY study_id ORDER BY acquired_at) AS batch
    FROM spaced
)
SELECT study_id, min(acquired_at) AS started_at, max(acquired_at) AS ended_at,
       count(DISTINCT run) AS n_runs, count(*) AS n_rows
FROM numbered
GROUP BY study_id, batch
