WITH outside AS (
    SELECT study_id, bait, prey, bool_or(IS_HIT(score)) AS theirs
    FROM {{complete_scores}}
    GROUP BY ALL
)
SELECT study_id, count(*) AS n_pairs, count(*) FILTER (is_hit AND theirs) AS n_both,
       count(*) FILTER (is_hit) - n_both AS n_only_ours,
       count(*) FILTER (theirs) - n_both AS n_only_theirs,
       n_both / nullif(count(*) FILTER (is_hit OR theirs), 0) AS jaccard
FROM {{interaction_scoring}} JOIN outside USING (study_id, bait, prey)
GROUP BY study_id
