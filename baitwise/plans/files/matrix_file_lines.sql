WITH lines AS (SELECT * FROM matrix_lines)
SELECT * FROM {{text_fields}}
