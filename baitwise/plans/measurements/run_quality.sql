WITH cells AS (
    SELECT *, CASE WHEN mean_quantity > 0 THEN mean_quantity END AS signal,
           accession IN (SELECT accession FROM contaminants) AS listed
    FROM {{protein_run_means}}
),
runs AS (
    SELECT study_id, run, count(*) AS n_proteins, count(signal) AS n_detected,
           coalesce(sum(signal), 0) AS total_quantity, median(log2(signal)) AS median_log2,
           sum(signal * listed::INT) / sum(signal) AS contaminant_share
    FROM cells
    GROUP BY ALL
)
SELECT *, n_detected < median(n_detected) OVER (PARTITION BY study_id) / 2 AS is_thin
FROM runs
