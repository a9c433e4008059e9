SELECT study_id, run, bait, count(*) OVER (PARTITION BY study_id, bait) AS n_runs
FROM {{assign_baits}}
WHERE status = 'assigned'
