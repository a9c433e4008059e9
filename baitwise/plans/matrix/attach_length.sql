SELECT study_id, accession, runs, quantities, length
FROM {{pivot_runs}} LEFT JOIN {{mean_length}} USING (study_id, accession)
