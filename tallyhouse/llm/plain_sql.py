"""Second opinions in DuckDB's SQL, with no regard for scale. The tests compare the queries with them."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""

# Compares all pairs. Hashing finds the same links, but for the rare miss of a pair close to the threshold.
EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::double[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
), reached AS (
    SELECT vec_id, vec_id AS member FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.member
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(member) AS component_id, vec_id = min(member) AS kept
FROM reached
GROUP BY vec_id
"""

# Scores every document that shares a term with an item.
BENCHMARK_SEARCH_SQL = r"""
WITH sided AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents UNION ALL SELECT false, item_id, text FROM benchmark
), terms AS MATERIALIZED (
    SELECT is_document, id, term, count(*) AS tf FROM (
        SELECT is_document, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM sided)
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS size, count(*) OVER (PARTITION BY term) AS df,
        count(DISTINCT id) OVER () AS holders, sum(tf) OVER () AS occurrences
    FROM terms WHERE is_document
), scored AS (
    SELECT item.id AS item_id, doc_id, sum(floor(1000 * ln((2 * holders + 2) / (2 * df + 1)))::bigint
        * (1000000000 * postings.tf // (1000 * postings.tf + 8 * (10 + 90 * size * holders // occurrences)))
    )::bigint AS score
    FROM terms item JOIN postings USING (term) WHERE NOT item.is_document
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::int AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""
