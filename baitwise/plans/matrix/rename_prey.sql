SELECT study_id, accession AS prey, runs, quantities, length
FROM {{attach_length}}
