WITH latest AS (
    SELECT * FROM {{typed_baits}} WHERE run IS NOT NULL
    QUALIFY entered_at = max(entered_at) OVER (PARTITION BY study_id, run)
)
SELECT study_id, run,
       CASE count(DISTINCT typed) WHEN 1 THEN min(typed) ELSE '[INSERT BAIT]' END AS bait,
       CASE count(DISTINCT typed) WHEN 0 THEN 'cleared' WHEN 1 THEN 'assigned'
            ELSE 'conflict' END AS status,
       entered_at
FROM latest
GROUP BY study_id, run, entered_at
