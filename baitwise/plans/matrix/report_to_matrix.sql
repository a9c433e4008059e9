SELECT *
FROM {{matrix_layout}} SEMI JOIN {{converted_studies}} USING (study_id)
ORDER BY study_id, "Prey"
