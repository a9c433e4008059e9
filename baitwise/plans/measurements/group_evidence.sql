SELECT study_id, accession, count(*) AS n_observations,
       count(*) FILTER (group_size > 1) AS n_shared,
       count(DISTINCT peptide) FILTER (group_size = 1) AS n_own_peptides,
       sum(quantity) AS whole_quantity, sum(quantity / group_size) AS split_quantity,
       min(group_size) > 1 AS group_only
FROM {{clean_observations}}
WHERE run IS NOT NULL AND accession IS NOT NULL
GROUP BY ALL
