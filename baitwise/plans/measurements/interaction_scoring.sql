WITH detected AS (
    SELECT study_id, run, accession, mean_quantity AS quantity, length
    FROM {{protein_run_means}} JOIN {{mean_length}} USING (study_id, accession)
    WHERE mean_quantity > 0
),
runs AS {{assigned_runs}}
SELECT *, IS_HIT(score) AS is_hit FROM {{pair_scores}}
