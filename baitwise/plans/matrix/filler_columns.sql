SELECT study_id, prey, length, runs, quantities, '#' AS "#", '#' AS "BaitSims"
FROM {{rename_prey}}
