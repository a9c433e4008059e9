-- The control enrichment up to the degrees of freedom; SQL has no t distribution to go on with.
WITH moments AS (
    SELECT study_id, bait, prey, count(*) AS n, avg(x) AS mean,
           CASE WHEN min(x) = max(x) THEN 0 ELSE var_samp(x) / n END AS error
    FROM (SELECT *, log2(1 + greatest(quantity, 0)) AS x FROM {{replicate_values}})
    GROUP BY study_id, bait, prey
),
compared AS (
    SELECT study_id, b.bait, prey, b.n, n_runs, b.mean - coalesce(c.mean, 0) AS log2_fold,
           b.error AS e1, coalesce(c.error, 0) AS e2
    FROM moments b
    JOIN (SELECT DISTINCT study_id, n_runs FROM {{assigned_runs}} WHERE bait = 'CONTROL')
         USING (study_id)
    LEFT JOIN (SELECT * FROM moments WHERE bait = 'CONTROL') c USING (study_id, prey)
    WHERE b.bait <> 'CONTROL' AND b.n > 1 AND n_runs > 1
)
SELECT study_id, bait, prey, log2_fold, log2_fold / nullif(sqrt(e1 + e2), 0) AS t_value,
       (e1 + e2) ** 2 / nullif(e1 ** 2 / (n - 1) + e2 ** 2 / (n_runs - 1), 0) AS degrees
FROM compared
