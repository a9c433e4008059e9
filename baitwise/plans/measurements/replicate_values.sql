-- Each prey that a bait's runs detect, with its quantity in every one of those runs.
WITH runs AS {{assigned_runs}},
cells AS {{protein_run_means}},
pairs AS (
    SELECT DISTINCT study_id, bait, accession
    FROM cells JOIN runs USING (study_id, run)
    WHERE mean_quantity > 0
)
SELECT study_id, bait, accession AS prey, coalesce(mean_quantity, 0) AS quantity
FROM pairs JOIN runs USING (study_id, bait) LEFT JOIN cells USING (study_id, run, accession)
