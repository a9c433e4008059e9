SELECT study_id, run, accession, weight,
       len(TOKENS(accession))::INT AS n_accessions, len(TOKENS(weight))::INT AS n_weights
FROM peptide_report
WHERE n_accessions <> n_weights
