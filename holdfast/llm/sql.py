"""DuckDB reference SQL that the tests use to validate the corpus queries."""

_WORDS = r"""
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_WORDS},
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(w) - 2, 1) + 1),
        lambda i: array_to_string(w[i:i + 2], ' '))) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT c.doc_id, other
    FROM common c JOIN sizes a ON a.doc_id = c.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)),
reached AS (
    SELECT doc_id, doc_id AS found FROM words
    UNION
    SELECT r.doc_id, other FROM reached r JOIN links ON links.doc_id = found)
SELECT doc_id, n_shingles,
    (SELECT min(found) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAREST_EMBEDDINGS = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
        floor(64 * unnest(embedding)::DOUBLE) AS x
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x::BIGINT * c.x::BIGINT)::BIGINT AS score
    FROM components q JOIN components c USING (dimension)
    WHERE q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id GROUP BY ALL)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""

LANGUAGE_MODEL_SCORES = f"""
WITH {_WORDS},
tokens AS (SELECT doc_id, generate_subscripts(w, 1) AS i, unnest(w) AS word FROM words),
grams AS (
    SELECT *, lag(word) OVER reading || ' ' || word AS bigram,
        lag(word, 2) OVER reading || ' ' || lag(word) OVER reading || ' ' || word AS trigram
    FROM tokens WINDOW reading AS (PARTITION BY doc_id ORDER BY i)),
elsewhere AS (
    SELECT doc_id, i, greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
        count(bigram) OVER (PARTITION BY bigram)
            - count(bigram) OVER (PARTITION BY bigram, doc_id) AS c2,
        count(trigram) OVER (PARTITION BY trigram)
            - count(trigram) OVER (PARTITION BY trigram, doc_id) AS c3
    FROM grams),
scored AS (
    SELECT doc_id, i, sign(c1) + sign(c2) + sign(c3) AS matched,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER reading
            WHEN c2 > 0 THEN c2 / lag(c1) OVER reading
            ELSE greatest(c1, 1) / c0 END AS ratio
    FROM elsewhere WINDOW reading AS (PARTITION BY doc_id ORDER BY i))
SELECT doc_id, count(i) AS n_words,
    coalesce(sum(ln(ratio) + (least(i, 3) - matched) * ln(0.4)), 0) AS log_score,
    [count(*) FILTER (matched = 0), count(*) FILTER (matched = 1),
        count(*) FILTER (matched = 2), count(*) FILTER (matched = 3)] AS matches,
    exp(-log_score / nullif(n_words, 0)) AS perplexity
FROM words LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""
