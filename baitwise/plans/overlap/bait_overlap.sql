WITH members AS {{prey_sets}}
SELECT * FROM {{chart_bars}}
