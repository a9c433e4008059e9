WITH numbered AS (
    SELECT r.*, coalesce(lab, '(none)') AS lab,
           row_number() OVER (PARTITION BY study_id, run, accession, weight, quantity,
                                           av_log2_quantity, peptide, acquired_at) AS copy_no
    FROM peptide_report r LEFT JOIN studies USING (study_id)
)
SELECT CASE grouping(lab, study_id) WHEN 0 THEN 'study' WHEN 1 THEN 'lab' ELSE 'all' END AS grain,
       lab, study_id, count(*) AS n_rows,
       count(*) FILTER (PRESENT(run) IS NULL) AS n_no_run,
       count(*) FILTER (PRESENT(accession) IS NULL) AS n_no_accession,
       count(*) FILTER (PRESENT(quantity) IS NULL) AS n_no_quantity,
       count(PRESENT(quantity)) - count(NUMBER(quantity)) AS n_text_quantity,
       count(*) FILTER (contains(accession, ';')) AS n_groups,
       count(*) FILTER (len(TOKENS(accession)) <> len(TOKENS(weight))) AS n_mismatches,
       count(*) FILTER (copy_no > 1) AS n_repeats
FROM numbered
GROUP BY ROLLUP (lab, study_id)
HAVING count(*) > 0
