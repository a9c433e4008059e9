WITH scored AS (
    SELECT study_id, bait, prey, coalesce(bool_or(IS_HIT(score)), false) AS hit
    FROM bait_scores WHERE prey IS NOT NULL
    GROUP BY ALL
)
SELECT study_id, bait, count(*) FILTER (hit IS NOT NULL AND n_runs IS NOT NULL) AS n_both,
       count(*) FILTER (hit IS NULL) AS n_only_measured,
       count(*) FILTER (n_runs IS NULL) AS n_only_scored,
       count(*) FILTER (n_runs IS NULL AND hit) AS n_unsupported_hits
FROM scored FULL JOIN {{replicate_summary}} USING (study_id, bait, prey)
WHERE bait <> 'CONTROL'
GROUP BY ALL
