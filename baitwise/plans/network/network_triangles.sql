WITH arcs AS (
    SELECT unnest([protein_a, protein_b]) AS protein, unnest([protein_b, protein_a]) AS partner
    FROM {{interaction_network}}
),
closed AS (
    SELECT a.protein, count(*) AS n
    FROM arcs a
    JOIN arcs b ON a.protein = b.protein AND a.partner < b.partner
    JOIN arcs c ON c.protein = a.partner AND c.partner = b.partner
    GROUP BY ALL
)
SELECT protein, degree, coalesce(n, 0) AS n_triangles,
       n_triangles / nullif(degree * (degree - 1) / 2, 0) AS clustering
FROM (SELECT protein, count(*) AS degree FROM arcs GROUP BY ALL) LEFT JOIN closed USING (protein)
