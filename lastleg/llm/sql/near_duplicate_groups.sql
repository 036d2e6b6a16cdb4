WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), placed AS (
    SELECT node, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT node,
        string_agg(word, ' ') OVER (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS MATERIALIZED (
    SELECT node, doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (node) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.node AS one, b.node AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.node = one
    JOIN sizes b ON b.node = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached(origin, node) AS (
    SELECT node, node FROM sizes
    UNION
    SELECT origin, other FROM reached JOIN links ON one = node
)
SELECT own.doc_id, own.n_shingles, min(member.doc_id) AS component_id, count(*) AS component_size
FROM reached JOIN sizes own ON own.node = origin JOIN sizes member ON member.node = reached.node
GROUP BY origin, own.doc_id, own.n_shingles
