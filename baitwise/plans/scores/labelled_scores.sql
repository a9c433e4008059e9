-- The curated pairs with an undisputed label and a score.
WITH labels AS (
    SELECT least(protein_a, protein_b) AS a, greatest(protein_a, protein_b) AS b,
           min(interacts) AS label
    FROM known_pairs WHERE protein_a <> protein_b
    GROUP BY 1, 2
    HAVING count(DISTINCT interacts) = 1
)
SELECT a, b, label, max(score) AS score
FROM labels JOIN {{complete_scores}} ON a = least(bait, prey) AND b = greatest(bait, prey)
GROUP BY a, b, label
