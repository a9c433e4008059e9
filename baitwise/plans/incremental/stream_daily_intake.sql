SELECT coalesce(lab, '(none)') AS lab, acquired_at::DATE AS acquired_on, count(*) AS n_rows,
       count(DISTINCT (study_id, run)) FILTER (PRESENT(run) IS NOT NULL) AS n_runs,
       count(*) FILTER (received_at > acquired_at + INTERVAL 24 HOURS) AS n_late,
       count(*) - count(NUMBER(quantity)) AS n_unquantified
FROM peptide_report LEFT JOIN studies USING (study_id)
GROUP BY 1, 2
