WITH cells AS (
    SELECT study_id, run, accession, log2(mean_quantity) AS x,
           CASE WHEN length > 0 THEN mean_quantity / length END AS ratio
    FROM {{protein_run_means}} JOIN {{mean_length}} USING (study_id, accession)
    WHERE mean_quantity > 0
),
runs AS (
    SELECT study_id, run, median(x) AS level, sum(ratio) AS total,
           median(median(x)) OVER (PARTITION BY study_id) AS common
    FROM cells
    GROUP BY study_id, run
)
SELECT study_id, run, accession, x - level + common AS levelled_log2, ratio / total AS abundance
FROM cells JOIN runs USING (study_id, run)
