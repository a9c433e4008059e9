WITH headers AS {{matrix_file_headers}},
counted AS (
    SELECT file_id, width - 4 AS n_runs,
           len([i FOR i IN range(5, width + 1)
                IF upper_baits[i] IN ('', '[INSERT BAIT]')
                OR lower_baits[i] IN ('', '[INSERT BAIT]')]) AS n_unlabelled,
           len([i FOR i IN range(5, width + 1)
                IF upper_baits[i] <> lower_baits[i]]) AS n_disagreeing,
           count(fields) AS n_lines, count(*) FILTER (len(fields) <> width) AS n_ragged,
           count(fields) - count(DISTINCT fields[1]) AS n_repeated,
           coalesce(sum(n_bad) FILTER (len(fields) = width), 0)::BIGINT AS n_bad_values
    FROM headers
    LEFT JOIN (
        SELECT *, len([f FOR f IN fields[5:] IF NUMBER(f) IS NULL]) AS n_bad
        FROM {{matrix_file_lines}} WHERE place > 3
    ) USING (file_id)
    GROUP BY 1, 2, 3, 4
)
SELECT file_id, n_runs IS NOT NULL AS header_ok, counted.* EXCLUDE (file_id),
       coalesce(n_runs > 0 AND n_lines > 0
                AND n_unlabelled + n_disagreeing + n_ragged + n_repeated + n_bad_values = 0,
                false) AS ready
FROM (SELECT DISTINCT file_id FROM matrix_lines) LEFT JOIN counted USING (file_id)
