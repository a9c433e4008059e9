WITH held AS (
    SELECT bait, prey, count(*) OVER (PARTITION BY bait) AS n
    FROM {{complete_scores}} WHERE IS_HIT(score)
    GROUP BY bait, prey
)
SELECT a.bait AS bait_a, b.bait AS bait_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM held a JOIN held b USING (prey)
WHERE a.bait < b.bait
GROUP BY a.bait, b.bait, a.n, b.n
HAVING jaccard >= 0.5
