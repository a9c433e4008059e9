-- For each row of the table tests, the chance of at least k of m marked among n of total.
WITH terms AS (
    SELECT *, unnest(range(greatest(k, n + m - total), least(n, m) + 1)) AS i
    FROM (SELECT DISTINCT k, n, m, total FROM tests)
),
tails AS (
    SELECT k, n, m, total,
           sum(exp(lgamma(m + 1) - lgamma(i + 1) - lgamma(m - i + 1)
                   + lgamma(total - m + 1) - lgamma(n - i + 1) - lgamma(total - m - n + i + 1)
                   - lgamma(total + 1) + lgamma(n + 1) + lgamma(total - n + 1))) AS p
    FROM terms
    GROUP BY ALL
)
SELECT tests.*, CASE WHEN p < 1e-300 THEN 0 ELSE least(p, 1) END AS p_value
FROM tests JOIN tails USING (k, n, m, total)
