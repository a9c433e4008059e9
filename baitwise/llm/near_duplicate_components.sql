-- Groups of near copies, by comparing all documents with a shingle in common (DuckDB).
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ')
                   FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id
),
links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes AS a ON a.doc_id = shared.doc_id JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, n AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
