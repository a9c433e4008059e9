SELECT * EXCLUDE (line_no)
FROM {{load_report_files}}
