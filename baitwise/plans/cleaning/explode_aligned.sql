SELECT study_id, run, STRIP(a) AS accession, STRIP(w) AS weight, quantity
FROM (
    SELECT *, unnest(TOKENS(accession)) AS a, unnest(TOKENS(weight)) AS w
    FROM peptide_report
    WHERE len(TOKENS(accession)) = len(TOKENS(weight))
)
