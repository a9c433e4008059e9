WITH known AS (
    SELECT study_id FROM peptide_report UNION SELECT study_id FROM bait_scores
    UNION SELECT study_id FROM studies
),
matrices AS (
    SELECT study_id, list(label ORDER BY field_no) FILTER (line_no = 1) AS header,
           max(line_no) - 3 AS n_rows, coalesce(sum(amount) FILTER (field_no > 4), 0) AS total
    FROM {{convert_and_label_studies}}
    GROUP BY study_id
),
files (study_id, file_name, status, header, n_rows, total) AS (
    SELECT study_id, 'matrix.tsv',
           CASE WHEN n_rows IS NOT NULL THEN 'written'
                WHEN study_id IN (SELECT study_id FROM peptide_report) THEN 'refused'
                ELSE 'no_report' END,
           header, n_rows, total
    FROM known LEFT JOIN matrices USING (study_id)
    UNION ALL
    SELECT study_id, 'set_sizes.tsv', 'written', ['bait', 'size', 'size_rank', 'in_top_sets'],
           count(size), coalesce(sum(size), 0)::DOUBLE
    FROM known LEFT JOIN {{set_sizes}} USING (study_id)
    GROUP BY study_id
    UNION ALL
    SELECT study_id, 'intersections.tsv', 'written', ['size_rank', 'baits', 'degree', 'size'],
           count(size), coalesce(sum(size), 0)::DOUBLE
    FROM known LEFT JOIN {{bait_overlap}} USING (study_id)
    GROUP BY study_id
)
SELECT study_id, file_name, status,
       CASE status WHEN 'written' THEN study_id || '/' || file_name END AS path,
       header, n_rows, total
FROM files
