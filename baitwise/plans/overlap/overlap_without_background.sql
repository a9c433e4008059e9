WITH in_controls AS (
    SELECT study_id, accession AS prey
    FROM {{protein_run_means}} JOIN {{assigned_runs}} USING (study_id, run)
    WHERE bait = 'CONTROL' AND mean_quantity > 0
),
members AS (
    SELECT * FROM {{prey_sets}} ANTI JOIN in_controls USING (study_id, prey)
    WHERE prey IS NOT NULL AND prey NOT IN (SELECT accession FROM contaminants)
)
SELECT * FROM {{chart_bars}}
