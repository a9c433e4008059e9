WITH converted AS {{converted_studies}},
matrices AS {{report_to_matrix}},
fixed (column_no, column_name) AS (VALUES (1, 'Prey'), (2, '#'), (3, 'Length'), (4, 'BaitSims')),
fields (study_id, column_no, column_name, prey, amount) AS (
    SELECT study_id, column_no, column_name, "Prey", CASE column_no WHEN 3 THEN "Length" END
    FROM converted LEFT JOIN matrices USING (study_id), fixed
    UNION ALL
    SELECT study_id, 4 + generate_subscripts(runs, 1), unnest(runs), "Prey", unnest(quantities)
    FROM matrices
)
SELECT study_id, column_no::INT AS column_no, column_name,
       CASE WHEN column_no IN (1, 2, 4) THEN count(prey) ELSE count(amount) END AS n_values,
       sum(amount) AS total,
       first(prey ORDER BY amount DESC, prey) FILTER (amount IS NOT NULL) AS top_prey
FROM fields
GROUP BY study_id, column_no, column_name
