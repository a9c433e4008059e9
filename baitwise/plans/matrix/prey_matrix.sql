SELECT study_id, prey, row_number() OVER (PARTITION BY study_id ORDER BY prey) AS row_no,
       length, quantities
FROM {{rename_prey}}
