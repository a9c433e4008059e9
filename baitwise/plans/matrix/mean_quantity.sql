SELECT * EXCLUDE (n_observations)
FROM {{protein_run_means}}
