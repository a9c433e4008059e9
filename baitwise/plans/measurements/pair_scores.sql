-- The score of each pair, given the tables detected (with quantity and length) and runs.
WITH abundances AS (
    SELECT *, per_residue / sum(per_residue) OVER (PARTITION BY study_id, run) AS abundance
    FROM (SELECT *, quantity / if(length > 0, length, 400) AS per_residue FROM detected)
),
features AS (
    SELECT *, bool_or(bait = 'CONTROL') OVER study AS has_controls,
           count(DISTINCT bait) OVER study AS n_baits,
           geomean(abundance) OVER study AS typical,
           sum(abundance * (bait = 'CONTROL')::INT) OVER protein AS in_controls,
           sum(abundance) OVER protein - abundance AS with_others
    FROM {{pair_features}}
    JOIN (SELECT DISTINCT study_id, accession AS prey, length FROM detected) USING (study_id, prey)
    WINDOW study AS (PARTITION BY study_id), protein AS (PARTITION BY study_id, prey)
)
SELECT study_id, bait, prey, abundance, reproducibility, specificity,
       abundance / (abundance + CASE WHEN has_controls THEN in_controls
                                     WHEN n_baits > 1 THEN with_others / (n_baits - 1)
                                     ELSE typical END) AS enrichment,
       coalesce(0.3 * reproducibility + 0.7 * enrichment, enrichment) AS score,
       concat_ws(',', if(reproducibility IS NULL, 'single_run', NULL),
                 if(n_baits = 1, 'no_comparison', NULL),
                 if(length > 0, NULL, 'unknown_length')) AS thin_evidence
FROM features
WHERE bait <> 'CONTROL'
