SELECT study_id, PRESENT(run) AS run,
       count(*) FILTER (len(TOKENS(accession)) = len(TOKENS(weight))) AS n_landed,
       count(*) - n_landed AS n_quarantined
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM peptide_report)
GROUP BY 1, 2
