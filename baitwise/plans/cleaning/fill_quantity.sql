SELECT study_id, run, accession, weight, coalesce(quantity, 0) AS quantity
FROM {{coerce_numeric}}
