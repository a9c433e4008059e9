SELECT study_id, run, accession, NUMBER(weight) AS weight, NUMBER(quantity) AS quantity
FROM {{explode_aligned}}
