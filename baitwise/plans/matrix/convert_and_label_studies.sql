WITH observed AS (
    SELECT study_id, replace(run, coalesce(run_prefix, ''), '') AS run, accession, length, quantity
    FROM {{clean_observations}} LEFT JOIN studies USING (study_id)
),
labelled AS (
    SELECT study_id, replace(run, coalesce(run_prefix, ''), '') AS run, min(typed) AS bait
    FROM {{typed_baits}} LEFT JOIN studies USING (study_id)
    GROUP BY 1, 2
    HAVING count(DISTINCT typed) = 1
)
SELECT * FROM {{matrix_fields}}
