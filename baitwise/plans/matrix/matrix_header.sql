WITH headers AS (
    SELECT study_id, list('[INSERT BAIT]') AS baits,
           list(CASE WHEN regexp_matches(run, '[\t"\r\n]')
                     THEN '"' || replace(run, '"', '""') || '"'
                     ELSE run END ORDER BY run) AS runs
    FROM (SELECT DISTINCT study_id, run FROM {{protein_run_means}})
    GROUP BY ALL
)
SELECT study_id, unnest([1, 2, 3]) AS line_no,
       unnest([array_to_string(['#', '#', '#', 'Exps'] || runs, chr(9)),
               array_to_string(['#', '#', '#', 'Baits'] || baits, chr(9)),
               array_to_string(['Prey', '#', 'Length', 'BaitSims'] || baits, chr(9))]) AS line
FROM (
    SELECT study_id, coalesce(runs, []) AS runs, coalesce(baits, []) AS baits
    FROM {{converted_studies}} LEFT JOIN headers USING (study_id)
)
