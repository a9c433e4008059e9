WITH counted AS (
    SELECT DISTINCT score AS threshold,
           count(*) FILTER (label) OVER w AS n_true, count(*) FILTER (NOT label) OVER w AS n_false
    FROM {{labelled_scores}}
    WINDOW w AS (ORDER BY score DESC)
)
SELECT *, n_true / (n_true + n_false) AS "precision",
       n_true / nullif(max(n_true) OVER (), 0) AS recall,
       n_false / nullif(max(n_false) OVER (), 0) AS false_positive_rate
FROM counted
