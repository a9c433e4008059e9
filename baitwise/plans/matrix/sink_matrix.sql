WITH observed AS {{clean_observations}},
labelled AS {{label_bait}}
SELECT * FROM {{matrix_fields}}
