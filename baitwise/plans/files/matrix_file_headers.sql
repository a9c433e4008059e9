-- The sound headers of the matrix files.
WITH headers AS (
    SELECT file_id, any_value(fields) FILTER (place = 1) AS runs,
           any_value(fields) FILTER (place = 2) AS uppers,
           any_value(fields) FILTER (place = 3) AS lowers
    FROM {{matrix_file_lines}}
    GROUP BY file_id
)
SELECT file_id, len(runs) AS width, runs,
       [STRIP(b) FOR b IN uppers] AS upper_baits, [STRIP(b) FOR b IN lowers] AS lower_baits
FROM headers
WHERE runs[1:4] = ['#', '#', '#', 'Exps'] AND uppers[1:4] = ['#', '#', '#', 'Baits']
  AND lowers[1:4] = ['Prey', '#', 'Length', 'BaitSims']
  AND len(uppers) = len(runs) AND len(lowers) = len(runs)
