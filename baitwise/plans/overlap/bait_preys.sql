SELECT study_id, bait, prey
FROM {{significant_hits}}
