WITH cells AS (
    SELECT file_id, line_no, fields[1] AS prey, NUMBER(fields[3]) AS length,
           generate_subscripts(fields, 1) AS i, unnest(fields) AS field, unnest(runs) AS run,
           unnest(upper_baits) AS upper_bait, unnest(lower_baits) AS lower_bait
    FROM {{matrix_file_lines}} JOIN {{matrix_file_headers}} USING (file_id)
    WHERE place > 3 AND len(fields) = width
)
SELECT file_id, line_no, i::INT AS field_no, prey, length, run,
       CASE WHEN upper_bait = lower_bait AND upper_bait NOT IN ('', '[INSERT BAIT]')
            THEN upper_bait END AS bait,
       NUMBER(field) AS quantity
FROM cells
WHERE i > 4 AND NUMBER(field) IS DISTINCT FROM 0
