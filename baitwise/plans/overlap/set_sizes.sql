SELECT *, size_rank <= 5 AS in_top_sets
FROM (
    SELECT study_id, bait, count(n_hits) AS size,
           row_number() OVER (PARTITION BY study_id ORDER BY size DESC, bait)::INT AS size_rank
    FROM {{listed_baits}} LEFT JOIN {{prey_sets}} USING (study_id, bait)
    GROUP BY study_id, bait
)
