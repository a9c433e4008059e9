WITH held AS (
    SELECT study_id, bait, prey, count(*) OVER (PARTITION BY prey) AS n
    FROM {{complete_scores}} WHERE IS_HIT(score)
    GROUP BY study_id, bait, prey
)
SELECT a.prey AS prey_a, b.prey AS prey_b, count(*) AS n_together, a.n AS n_a, b.n AS n_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM held a JOIN held b USING (study_id, bait)
WHERE a.prey < b.prey
GROUP BY a.prey, b.prey, a.n, b.n
HAVING count(*) >= 3
