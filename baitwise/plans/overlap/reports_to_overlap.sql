WITH bait_scores AS {{interaction_scoring}}
SELECT * FROM {{bait_overlap}}
