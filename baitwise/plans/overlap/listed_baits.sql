SELECT DISTINCT * FROM (
    SELECT study_id, unnest(listed_baits) AS bait FROM studies
    UNION ALL
    SELECT study_id, bait FROM bait_scores LEFT JOIN studies USING (study_id)
    WHERE listed_baits IS NULL
)
WHERE bait IS NOT NULL
