SELECT study_id, accession, avg(length) AS length, count(DISTINCT weight) AS n_weights,
       min(weight) AS min_weight, max(weight) AS max_weight,
       count(*) - count(weight) AS n_without_weight, count(DISTINCT weight) > 1 AS conflicting
FROM {{clean_observations}}
WHERE accession IS NOT NULL
GROUP BY ALL
