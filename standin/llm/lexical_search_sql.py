"""DuckDB reference SQL that defines the expected results of the benchmark's BM25 search."""

TOP_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT true AS is_document, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL SELECT false, row_number() OVER (), item_id, text FROM benchmark
), occurrences AS (
    SELECT is_document, row_no, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS MATERIALIZED (
    SELECT is_document, row_no, id, term, count(*) AS tf FROM occurrences GROUP BY ALL
), postings AS (
    SELECT row_no, id, term, tf, sum(tf) OVER (PARTITION BY row_no) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM counts WHERE is_document
), corpus AS (
    SELECT count(DISTINCT row_no) AS n_documents, sum(tf) AS n_terms FROM counts WHERE is_document
), scores AS (
    SELECT q.row_no AS query, q.id AS item_id, p.id AS doc_id, CAST(sum(
        q.tf * CAST(floor(1000 * ln(CAST(2 * n_documents + 2 AS DOUBLE) / (2 * df + 1))) AS BIGINT)
        * (1000000000 * p.tf // (1000 * p.tf + 8 * (25 + 75 * n * n_documents // n_terms)))) AS BIGINT) AS score
    FROM counts q JOIN postings p USING (term), corpus
    WHERE NOT q.is_document
    GROUP BY q.row_no, q.id, p.row_no, p.id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id NULLS LAST) AS INTEGER) AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
