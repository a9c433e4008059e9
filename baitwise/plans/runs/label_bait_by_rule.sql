WITH named AS (
    SELECT study_id, run, CASE WHEN status = 'assigned' THEN bait END AS sheet_bait,
           CASE WHEN regexp_full_match(string_split(run, '_')[-1], 'rep[0-9]+(\.raw)?')
                THEN nullif(string_split(run, '_')[-2], '') END AS derived
    FROM {{assign_baits}}
)
SELECT study_id, run, coalesce(derived, '[INSERT BAIT]') AS bait, sheet_bait,
       nullif(derived, '[INSERT BAIT]') = sheet_bait AS agrees
FROM named
