WITH peptide_report AS {{convertible_rows}}
SELECT study_id AS file_id, line_no, field_no, label, amount
FROM {{sink_matrix}}
