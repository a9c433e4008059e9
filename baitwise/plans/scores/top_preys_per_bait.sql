WITH best AS (
    SELECT * FROM {{complete_scores}} WHERE bait <> prey
    QUALIFY row_number() OVER (PARTITION BY bait, prey ORDER BY score DESC, study_id) = 1
)
SELECT bait, row_number() OVER (PARTITION BY bait ORDER BY score DESC, prey)::INT AS score_rank,
       prey, gene, score AS best_score, study_id
FROM best LEFT JOIN proteins ON accession = prey
QUALIFY score_rank <= 10
