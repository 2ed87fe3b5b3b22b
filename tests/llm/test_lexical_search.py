"""Tests that search over the stratified index matches brute-force ranking while pruning strata."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyfleet.llm.lexical_index import LexicalIndex, build_index
from tallyfleet.llm.lexical_search import TopKResults, Shard, search
from tests.llm.corpus import to_multiset, edge_case_rows, random_text, table


def items(spark, rows):
    items_df = spark.createDataFrame(rows, "item_id long, text string")
    return items_df.withColumns(
        {
            name: F.lit(name)
            for name in ("query", "block", "place", "rank", "term", "doc_id")
        }
    )


def count_terms(text: str | None) -> Counter:
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def brute_force(rows, queries, k: int) -> Counter:
    docs = [(doc_id, count_terms(text)) for doc_id, text in rows if count_terms(text)]
    n_terms = sum(tf.total() for _, tf in docs)
    doc_freqs = Counter(term for _, tf in docs for term in tf)

    def score(query: Counter, tf: Counter) -> int:
        length_norm = 75 + 25 * tf.total() * len(docs) // n_terms
        return sum(
            query_tf
            * math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))
            for term, query_tf in query.items()
            if term in tf
        )

    ranked = Counter()
    for item_id, query in (
        (item_id, count_terms(text)) for item_id, text in set(queries)
    ):
        scored = sorted(
            (-score(query, tf), doc_id is None, doc_id or 0, doc_id)
            for doc_id, tf in docs
        )
        ranked.update(
            (item_id, rank, hit[3], -hit[0])
            for rank, hit in enumerate(scored[:k], 1)
            if hit[0]
        )
    return ranked


def test_scores_match_hand_computed_values(spark):
    """N = 2 and L = 4 give length norms 112 and 87. IDF is floor(1000 ln 1.2) = 182 for "a", floor(1000 ln 2) = 693 for "b"."""
    actual = search(
        build_index(table(spark, [(1, "A, b b"), (2, "a"), (3, "?!")])),
        items(spark, [(9, "a B b")]),
    )
    assert set(to_multiset(actual)) == {
        (9, 1, 1, 182 * 426_621 + 2 * 693 * 598_086),
        (9, 2, 2, 182 * 489_236),
    }


@pytest.mark.parametrize(
    "shard_bytes, block_bytes, k", [(2**23, 2**21, 20), (2000, 3000, 3)]
)
def test_ranking_matches_brute_force_on_edge_cases(spark, shard_bytes, block_bytes, k):
    rng = random.Random(0)
    rows = [
        *edge_case_rows(),
        *(
            (doc_id, random_text(doc_id % 150, rng.choice([3, 9, 40, 200])))
            for doc_id in range(10, 400)
        ),
    ]
    rows += [(500, "É é_É aB9 ab9"), (501, "ends"), (502, "with")]
    queries = [
        (item_id, random_text(item_id, 1 + item_id)) for item_id in range(25)
    ] + [(0, random_text(0, 1)), (1, random_text(4, 60))]
    queries += [
        (30, None),
        (31, ""),
        (32, "unheard"),
        (33, "É AB9 😀 漢字"),
        (None, "x" * 5000),
        (34, "endswith"),
    ]
    actual = search(
        build_index(table(spark, rows), shard_bytes=shard_bytes),
        items(spark, queries),
        k,
        block_bytes,
    )
    assert to_multiset(actual) == brute_force(rows, queries, k)


def test_ties_are_broken_by_smallest_doc_id(spark):
    rows = [
        (doc_id * 37 % 1000, "same words here" if doc_id % 3 else "same here words")
        for doc_id in range(1000)
    ]
    rows += [(doc_id, "other") for doc_id in range(1000, 1100)]
    actual = search(
        build_index(table(spark, rows), shard_bytes=500),
        items(spark, [(1, "words")]),
        5,
    )
    assert set(to_multiset(actual, "rank", "doc_id")) == {
        (doc_id + 1, doc_id) for doc_id in range(5)
    }


def test_postings_are_sorted_by_stratum_then_descending_term_frequency(spark, tmp_path):
    rows = [
        (10, "a b b b"),
        (11, "a a a b"),
        (12, "a"),
        (13, "b a c c"),
        (14, "c c c c c c c"),
    ]
    build_index(table(spark, rows, partitions=1), str(tmp_path / "index"))
    index = LexicalIndex.open(spark, str(tmp_path / "index"))
    (posting_list,) = index.shards.filter(F.col("term") == F.lit(b"a")).collect()
    assert (index.formula.n_documents, index.formula.n_terms, posting_list.df) == (
        5,
        20,
        4,
    )
    assert posting_list.strata == [(81, [(1, [2])]), (100, [(3, [1]), (1, [0, 3])])]


def test_score_bounds_prune_most_strata(spark):
    rows = [(doc_id, "needle " + "hay " * doc_id) for doc_id in range(200)] + [
        (-1, "straw")
    ] * 50
    index = build_index(table(spark, rows, partitions=1))
    shard_df = index.shards.filter(
        F.isnull("term") | (F.col("term") == F.lit(b"needle"))
    )
    query_weights = F.expr(
        "if(term IS NULL, NULL, array(struct(0L AS query, 1L AS weight)))"
    )
    shard = Shard(shard_df.withColumn("askers", query_weights).toArrow(), index.formula)
    top_k = TopKResults(1, 5)
    shard.offer_to(top_k)
    assert top_k.columns()[2].to_pylist() == [0, 1, 2, 3, 4]
    assert shard.n_visits <= 3 and len(shard.strata) > 50


def test_empty_documents_terms_or_queries_return_no_rows(spark):
    assert (
        search(build_index(table(spark, [])), items(spark, [(1, "word")])).count() == 0
    )
    assert (
        search(
            build_index(table(spark, [(1, None), (2, "...")])), items(spark, [])
        ).count()
        == 0
    )
