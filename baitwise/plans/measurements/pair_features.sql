-- The features of each pair, given the tables abundances and runs.
WITH shares AS (
    SELECT *, abundance / sum(abundance) OVER (PARTITION BY study_id, bait, accession) AS p
    FROM abundances JOIN runs USING (study_id, run)
    WHERE abundance IS NOT NULL
),
pairs AS (
    SELECT study_id, bait, accession AS prey, sum(abundance) / n_runs AS abundance,
           -sum(p * ln(p)) / nullif(ln(n_runs), 0) AS reproducibility
    FROM shares
    GROUP BY study_id, bait, accession, n_runs
)
SELECT *, abundance / sum(abundance) OVER (PARTITION BY study_id, prey) AS specificity
FROM pairs
