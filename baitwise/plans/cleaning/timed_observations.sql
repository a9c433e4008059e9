WITH blanked AS (
    SELECT * REPLACE (PRESENT(run) AS run, PRESENT(accession) AS accession)
    FROM peptide_report
),
split AS (
    SELECT *, unnest(TOKENS(accession)) AS a, unnest(TOKENS(weight)) AS w,
           len(TOKENS(accession))::INT AS group_size
    FROM blanked
    WHERE len(TOKENS(accession)) = len(TOKENS(weight))
)
SELECT study_id, run, STRIP(a) AS accession, peptide, group_size, NUMBER(w) AS weight,
       floor(NUMBER(w) / 110) AS length, coalesce(NUMBER(quantity), 0) AS quantity, received_at
FROM split
