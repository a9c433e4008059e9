SELECT study_id, prey AS "Prey", "#", length AS "Length", "BaitSims", runs, quantities
FROM {{filler_columns}}
