SELECT study_id, run, accession, avg(quantity) AS mean_quantity, count(*) AS n_observations,
       max(received_at) AS last_received_at
FROM {{timed_observations}}
WHERE run IS NOT NULL AND accession IS NOT NULL
GROUP BY ALL
