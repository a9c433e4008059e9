WITH counted AS (
    SELECT file_id, coalesce(any_value(names), []) AS header,
           count(*) FILTER (place > 1) AS n_rows,
           count(*) FILTER (is_long) AS n_long_lines,
           count(*) FILTER (len(TOKENS(accession)) <> len(TOKENS(weight))) AS unequal,
           bool_or(run IN ('Prey', '#', 'Length', 'BaitSims')
                   AND PRESENT(accession) IS NOT NULL) AS reserved
    FROM (SELECT DISTINCT file_id FROM report_lines) LEFT JOIN {{report_file_rows}} USING (file_id)
    GROUP BY file_id
),
checked AS (
    SELECT *, [name FOR name IN ['PEP.MS1Quantity', 'PG.MolecularWeight', 'PG.ProteinAccessions',
                                 'R.FileName'] IF NOT list_contains(header, name)] AS lacking
    FROM counted
)
SELECT file_id, n_rows, coalesce(array_to_string(lacking, ','), '') AS missing_columns,
       n_long_lines, CASE WHEN len(lacking) = 0 THEN unequal END AS n_mismatches,
       CASE WHEN len(lacking) > 0 THEN 'missing_column' WHEN n_long_lines > 0 THEN 'long_line'
            WHEN unequal > 0 THEN 'arity_mismatch' WHEN reserved THEN 'reserved_run'
            ELSE 'ok' END AS status
FROM checked
