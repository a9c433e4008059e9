SELECT file_id, line_no, PRESENT(run) AS run, PRESENT(accession) AS accession,
       PRESENT(weight) AS weight, PRESENT(quantity) AS quantity,
       PRESENT(av_log2_quantity) AS av_log2_quantity
FROM {{report_file_rows}} JOIN {{check_report_files}} USING (file_id)
WHERE place > 1 AND status NOT IN ('missing_column', 'long_line')
