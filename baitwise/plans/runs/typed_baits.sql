SELECT study_id, run, nullif(nullif(STRIP(bait), ''), '[INSERT BAIT]') AS typed, entered_at
FROM run_baits
