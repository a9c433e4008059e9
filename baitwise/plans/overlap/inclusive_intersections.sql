WITH kept AS (SELECT *, 1 << (size_rank - 1) AS flag FROM {{top_sets}}),
sets AS (SELECT DISTINCT study_id, bait, flag FROM kept),
masks AS (
    SELECT study_id, unnest(range(1, 1 << count(*)))::INT AS mask FROM sets GROUP BY study_id
),
combinations AS (
    SELECT study_id, mask, string_agg(bait, '&' ORDER BY bait) AS baits
    FROM masks JOIN sets USING (study_id)
    WHERE mask & flag <> 0
    GROUP BY ALL
),
preys AS (SELECT study_id, prey, bit_or(flag) AS held FROM kept GROUP BY ALL)
SELECT study_id, mask, baits, count(*) FILTER (held & mask = mask) AS n_in_all,
       count(*) FILTER (held & mask <> 0) AS n_in_any, count(*) FILTER (held = mask) AS n_exclusive
FROM combinations JOIN preys USING (study_id)
GROUP BY ALL
