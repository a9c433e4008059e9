WITH carried AS (SELECT accession AS prey, unnest(list_distinct(terms)) AS term FROM proteins),
background AS (
    SELECT study_id, prey, count(*) OVER (PARTITION BY study_id) AS total
    FROM bait_scores JOIN proteins ON accession = prey
    GROUP BY study_id, prey
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY study_id, bait) AS n
    FROM {{prey_sets}} JOIN background USING (study_id, prey)
),
tests AS (
    SELECT study_id, bait, term, n, m, total, count(*) AS k
    FROM members JOIN carried USING (prey)
    JOIN (SELECT study_id, term, count(*) AS m
          FROM background JOIN carried USING (prey) GROUP BY ALL)
         USING (study_id, term)
    GROUP BY ALL
),
scaled AS (
    SELECT *, p_value * count(*) OVER w / row_number() OVER (w ORDER BY p_value) AS adjusted
    FROM {{hypergeometric_tails}}
    WINDOW w AS (PARTITION BY study_id, bait)
)
SELECT study_id, bait, term, k AS n_both, n AS n_set, m AS n_term, total AS n_background, p_value,
       least(1, min(adjusted) OVER (PARTITION BY study_id, bait ORDER BY p_value DESC)) AS q_value
FROM scaled
