SELECT * EXCLUDE (preys)
FROM {{exclusive_intersections}}
WHERE size_rank <= 40
