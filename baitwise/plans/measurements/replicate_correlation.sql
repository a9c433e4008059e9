WITH runs AS {{assigned_runs}},
levels AS (
    SELECT study_id, bait, run, accession, log2(mean_quantity) AS x
    FROM {{protein_run_means}} JOIN runs USING (study_id, run)
    WHERE mean_quantity > 0
),
depths AS (
    SELECT study_id, bait, run, count(accession) AS n
    FROM runs LEFT JOIN levels USING (study_id, bait, run)
    GROUP BY ALL
),
pairs AS (
    SELECT study_id, a.run AS run_a, b.run AS run_b, bait, a.n + b.n AS both_depths
    FROM depths a JOIN depths b USING (study_id, bait)
    WHERE a.run < b.run
),
shared AS (
    SELECT study_id, a.run AS run_a, b.run AS run_b, count(*) AS n,
           CASE WHEN n >= 3 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x)
                THEN corr(a.x, b.x) END AS correlation
    FROM levels a JOIN levels b USING (study_id, bait, accession)
    GROUP BY 1, 2, 3
)
SELECT study_id, run_a, run_b, bait, coalesce(n, 0) AS n_shared,
       n_shared / nullif(both_depths - n_shared, 0) AS jaccard, correlation
FROM pairs LEFT JOIN shared USING (study_id, run_a, run_b)
