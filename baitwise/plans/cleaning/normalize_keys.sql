SELECT study_id, run, STRIP(accession) AS accession, weight, quantity
FROM peptide_report
