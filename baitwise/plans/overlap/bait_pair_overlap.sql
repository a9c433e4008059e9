WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY study_id, bait) AS size
    FROM {{prey_sets}} WHERE prey IS NOT NULL
),
backgrounds AS (SELECT study_id, count(DISTINCT prey) AS total FROM bait_scores GROUP BY ALL),
tests AS (
    SELECT study_id, a.bait AS bait_a, b.bait AS bait_b, a.size AS n, b.size AS m, total,
           count(*) AS k
    FROM members a JOIN members b USING (study_id, prey) JOIN backgrounds USING (study_id)
    WHERE a.bait < b.bait
    GROUP BY ALL
)
SELECT study_id, bait_a, bait_b, n AS size_a, m AS size_b, k AS n_shared,
       k / (n + m - k) AS jaccard, total AS n_background, p_value
FROM {{hypergeometric_tails}}
