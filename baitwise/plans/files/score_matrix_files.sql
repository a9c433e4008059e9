WITH runs AS (
    SELECT *, count(*) OVER (PARTITION BY study_id, bait) AS n_runs
    FROM (
        SELECT file_id AS study_id, unnest(range(5, width + 1)) AS run,
               unnest(upper_baits[5:]) AS bait
        FROM {{matrix_file_headers}} JOIN {{check_matrix_files}} USING (file_id)
        WHERE ready
    )
),
detected AS (
    SELECT file_id AS study_id, field_no AS run, prey AS accession, quantity, length
    FROM {{load_matrix_files}}
    WHERE quantity > 0
)
SELECT study_id AS file_id, * EXCLUDE (study_id)
FROM {{pair_scores}}
