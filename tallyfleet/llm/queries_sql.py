"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. Tests use them as expected results."""

EXACT_DUPLICATES = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

NEAREST_VECTORS = """
    WITH whole AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ), scored AS (
        SELECT asking.vec_id AS query_id, offered.vec_id,
               list_inner_product(asking.components, offered.components)::BIGINT AS score
        FROM whole asking JOIN whole offered ON asking.vec_id != offered.vec_id
        WHERE asking.vec_id % 50 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored
    QUALIFY rank <= 5
"""

RANKED_DOCUMENTS = r"""
    WITH texts AS (
        SELECT 'document' AS kind, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', row_number() OVER (), item_id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    ), counted AS (
        SELECT kind, row_no, id, translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
               count(*) AS tf
        FROM (SELECT *, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts)
        GROUP BY 1, 2, 3, 4
    ), postings AS (
        SELECT *, (sum(tf) OVER (PARTITION BY row_no))::BIGINT AS n, count(*) OVER (PARTITION BY term) AS df
        FROM counted WHERE kind = 'document'
    ), corpus AS (
        SELECT count(DISTINCT row_no) AS n_documents, sum(tf)::BIGINT AS n_terms FROM postings
    ), scored AS (
        SELECT item.row_no AS item_no, item.id AS item_id, postings.id AS doc_id,
               sum(item.tf * floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
                   * (1000000000 * postings.tf // (1000 * postings.tf + 12 * (75 + 25 * n * n_documents // n_terms)))
               )::BIGINT AS score
        FROM counted item JOIN postings USING (term), corpus WHERE item.kind = 'item'
        GROUP BY item.row_no, item.id, postings.row_no, postings.id
    )
    SELECT item_id, (row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
    FROM scored WHERE score > 0
    QUALIFY rank <= 20
"""
