WITH lines AS (SELECT * FROM score_lines),
split AS (
    SELECT file_id, line_no, place, [trim(f, ' ' || chr(9)) FOR f IN fields] AS fields
    FROM {{text_fields}}
),
bound AS (
    SELECT file_id, line_no, fields[list_position(names, 'Bait')] AS bait,
           fields[list_position(names, 'Prey')] AS prey,
           fields[list_position(names, 'Score')] AS score
    FROM split JOIN (SELECT file_id, fields AS names FROM split WHERE place = 1) USING (file_id)
    WHERE place > 1 AND list_has_all(names, ['Bait', 'Prey', 'Score'])
)
SELECT file_id, line_no, nullif(nullif(bait, ''), 'NA') AS bait,
       nullif(nullif(prey, ''), 'NA') AS prey, NUMBER(score) AS score
FROM bound
