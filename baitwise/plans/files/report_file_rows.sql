-- Every line of every report file, its header included, bound to that header.
WITH lines AS (SELECT * FROM report_lines),
split AS {{text_fields}}
SELECT file_id, line_no, place, names, len(fields) > len(names) AS is_long,
       fields[list_position(names, 'R.FileName')] AS run,
       fields[list_position(names, 'PG.ProteinAccessions')] AS accession,
       fields[list_position(names, 'PG.MolecularWeight')] AS weight,
       fields[list_position(names, 'PEP.MS1Quantity')] AS quantity,
       fields[list_position(names, 'PG.AvLog2Quantity')] AS av_log2_quantity
FROM split JOIN (SELECT file_id, fields AS names FROM split WHERE place = 1) USING (file_id)
