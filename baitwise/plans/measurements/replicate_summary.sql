SELECT study_id, bait, prey, count(*) AS n_runs, count(*) FILTER (quantity > 0) AS n_detected,
       avg(quantity) AS mean_quantity, stddev_samp(quantity) AS sd_quantity
FROM {{replicate_values}}
GROUP BY ALL
