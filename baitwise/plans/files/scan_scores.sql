SELECT * EXCLUDE (line_no)
FROM {{load_score_files}}
