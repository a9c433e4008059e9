SELECT study_id, run,
       CASE count(DISTINCT typed) WHEN 1 THEN min(typed) ELSE '[INSERT BAIT]' END AS bait,
       CASE count(DISTINCT typed) WHEN 0 THEN 'unmapped' WHEN 1 THEN 'assigned'
            ELSE 'conflict' END AS status,
       count(DISTINCT typed) AS n_baits
FROM {{label_bait}} LEFT JOIN {{typed_baits}} USING (study_id, run)
GROUP BY study_id, run
