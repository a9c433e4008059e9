-- The largest exclusive intersections of the largest sets in the table members.
WITH largest AS (
    SELECT study_id, bait FROM members
    GROUP BY study_id, bait
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY count(*) DESC, bait) <= 5
),
kept AS (SELECT * FROM members JOIN largest USING (study_id, bait))
SELECT study_id, size_rank, baits, degree, size
FROM {{ranked_combinations}}
WHERE size_rank <= 40
