WITH ranked AS (
    SELECT study_id, run, accession AS bait, mean_quantity AS quantity,
           rank() OVER (PARTITION BY study_id, run ORDER BY mean_quantity DESC) AS place,
           sum(greatest(mean_quantity, 0)) OVER (PARTITION BY study_id, run) AS total
    FROM {{protein_run_means}}
)
SELECT study_id, run, bait, coalesce(quantity, 0) AS bait_quantity,
       coalesce(quantity, 0) > 0 AS recovered, CASE WHEN quantity > 0 THEN place END AS bait_rank,
       CASE WHEN quantity > 0 THEN quantity / total END AS bait_share
FROM {{assigned_runs}} LEFT JOIN ranked USING (study_id, run, bait)
WHERE bait <> 'CONTROL'
