-- The fields of the matrix files, given the tables observed and labelled.
WITH cells AS (
    SELECT study_id, run, accession, avg(quantity) AS mean
    FROM observed
    WHERE run IS NOT NULL AND accession IS NOT NULL
    GROUP BY ALL
),
accepted AS (
    SELECT study_id FROM peptide_report
    EXCEPT SELECT study_id FROM {{arity_mismatches}}
    EXCEPT SELECT study_id FROM cells WHERE run IN ('Prey', '#', 'Length', 'BaitSims')
),
runs AS (
    SELECT study_id, run, coalesce(bait, '[INSERT BAIT]') AS bait,
           4 + row_number() OVER (PARTITION BY study_id ORDER BY run) AS field_no
    FROM (SELECT DISTINCT study_id, run FROM cells) LEFT JOIN labelled USING (study_id, run)
),
preys AS (
    SELECT study_id, accession, avg(length) AS length,
           3 + row_number() OVER (PARTITION BY study_id ORDER BY accession) AS line_no
    FROM observed SEMI JOIN cells USING (study_id, accession)
    GROUP BY study_id, accession
),
fields (study_id, line_no, field_no, label, amount) AS (
    SELECT study_id, line_no, unnest([1, 2, 3, 4]), unnest(labels), NULL::DOUBLE
    FROM accepted, (VALUES (1, ['#', '#', '#', 'Exps']), (2, ['#', '#', '#', 'Baits']),
                           (3, ['Prey', '#', 'Length', 'BaitSims'])) AS opening (line_no, labels)
    UNION ALL
    SELECT study_id, unnest([1, 2, 3]), field_no, unnest([run, bait, bait]), NULL FROM runs
    UNION ALL
    SELECT study_id, line_no, unnest([1, 2, 3, 4]), unnest([accession, '#', NULL, '#']),
           unnest([NULL, NULL, length, NULL])
    FROM preys
    UNION ALL
    SELECT study_id, line_no, field_no, NULL, coalesce(mean, 0)
    FROM preys JOIN runs USING (study_id) LEFT JOIN cells USING (study_id, run, accession)
)
SELECT study_id, line_no::BIGINT AS line_no, field_no::INT AS field_no, label, amount
FROM fields SEMI JOIN accepted USING (study_id)
