WITH abundances AS {{normalized_abundance}},
runs AS {{assigned_runs}}
SELECT * FROM {{pair_features}}
