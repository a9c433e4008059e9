SELECT *, floor(weight / 110) AS length
FROM {{coerce_numeric}}
