WITH weighed AS (
    SELECT accession, median(weight) AS weight
    FROM {{clean_observations}}
    WHERE accession IS NOT NULL AND weight > 0
    GROUP BY accession
),
known AS (SELECT accession, weight, residues FROM weighed LEFT JOIN proteins USING (accession)),
line AS (
    SELECT regr_intercept(residues, weight) AS a, regr_slope(residues, weight) AS b
    FROM known WHERE residues IS NOT NULL
    HAVING count(DISTINCT weight) > 1
)
SELECT known.*, floor(weight / 110) AS rule_length, a + b * weight AS fitted_length
FROM known LEFT JOIN line ON true
