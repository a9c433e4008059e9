SELECT study_id, accession, length
FROM {{protein_lengths}}
