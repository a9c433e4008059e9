WITH entries AS (
    SELECT DISTINCT * FROM {{typed_baits}} WHERE run IS NOT NULL AND typed <> 'CONTROL'
),
measured AS (SELECT *, [STRIP(t) FOR t IN TOKENS(accession)] AS members FROM peptide_report)
SELECT e.study_id, e.run, typed AS bait, entered_at,
       count(*) FILTER (list_contains(members, typed)
                        AND received_at BETWEEN entered_at - INTERVAL 7 DAYS
                                            AND entered_at + INTERVAL 7 DAYS) AS n_rows,
       n_rows > 0 AS confirmed
FROM entries e LEFT JOIN measured USING (study_id, run)
GROUP BY 1, 2, 3, 4
