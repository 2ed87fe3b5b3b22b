"""Test the threshold-based top-k search against a brute-force comparison of all pairs."""

import math
import random
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from tallyfleet.llm import top_k
from tallyfleet.operators.joins import prefiltered
from tallyfleet.sources.folders import materialize
from tests.llm.corpus import to_multiset


def brute_force(rows, k) -> Counter:
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = Counter()
    for query_id in (vec_id for vec_id in quantized if vec_id % 5 == 0):
        products = (
            (sum(a * b for a, b in zip(quantized[query_id], quantized[other])), other)
            for other in quantized
        )
        clamped = (
            (max(-(2**63), min(score, 2**63 - 1)), other) for score, other in products
        )
        ranked = sorted(
            (-score, other) for score, other in clamped if other != query_id
        )
        results.update(
            (query_id, rank, other, -score)
            for rank, (score, other) in enumerate(ranked[:k], 1)
        )
    return results


def search(spark, rows, k, **options) -> Counter:
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "1 AS cutoff")
    return to_multiset(
        top_k.top_k_by_inner_product(
            vectors.filter("vec_id % 5 = 0"), vectors, k, **options
        )
    )


@pytest.mark.parametrize(
    "n_lists, head_length, tile",
    [(2, 64, (4096, 4096)), (3, 1, (20, 50)), (9, 64, (30, 3))],
)
def test_random_vectors_with_many_ties(spark, n_lists, head_length, tile):
    rng = random.Random(n_lists)
    rows = [
        (vec_id, [rng.gauss(0, 0.3) for _ in range(8)]) for vec_id in range(-20, 150)
    ]
    rows += [
        (vec_id, [rng.choice([-0.5, 0.0, 0.5]) for _ in range(8)])
        for vec_id in range(150, 220)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(220, 330)]
    assert search(
        spark, rows, 5, n_lists=n_lists, head_length=head_length, tile=tile
    ) == brute_force(rows, 5)


def test_threshold_finds_best_match_outside_list_heads(spark):
    axis_aligned = [(5 * n + 1, [1.0, 0.0]) for n in range(80)] + [
        (5 * n + 2, [0.0, 1.0]) for n in range(80)
    ]
    rows = [(0, [1.0, 1.0]), (999, [0.75, 0.75]), *axis_aligned]
    assert search(spark, rows, 2) == Counter(
        [(0, 1, 999, 256 * 384), (0, 2, 1, 256 * 256)]
    )


def test_few_lists_need_second_pass(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        top_k,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    rng = random.Random(1)
    rows = [(vec_id, [rng.gauss(0, 0.3) for _ in range(8)]) for vec_id in range(1500)]
    assert search(spark, rows, 5, tile=(200, 300)) == brute_force(rows, 5)
    first_pass_count, _, second_pass_count = (df.count() for df in materialized)
    assert first_pass_count == 300 * 5 and second_pass_count < first_pass_count / 10


def test_reshuffles_candidates_only_for_unresolved_tiles(spark, monkeypatch):
    reshuffled = []
    monkeypatch.setattr(
        top_k,
        "prefiltered",
        lambda *args: reshuffled.append(prefiltered(*args)) or reshuffled[-1],
    )
    rows = [(vec_id, [vec_id / 256] * 2) for vec_id in range(1, 600)]
    assert search(spark, rows, 5, tile=(200, 100)) == brute_force(rows, 5)
    assert [candidates.count() for candidates in reshuffled] == [0]


def test_edge_case_vectors_negative_scores_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-1.0, -3.0]),
        (1, [-1.0, -3.0]),
        (2, [-2.0]),
        (3, [-1.0, 0.0, 9.0]),
    ]
    rows += [
        (5, None),
        (10, [math.nan, 1.0]),
        (11, [-math.inf, 1.0]),
        (12, [None, 1.0]),
        (None, [5.0, 5.0]),
        (15, []),
    ]
    for k in (2, 9):
        assert search(spark, rows, k) == brute_force(rows, k)


@pytest.mark.parametrize("size", [3e6, 1e30])
def test_large_components_stay_exact_up_to_64_bits(spark, size):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.uniform(-1, 1) * (size if vec_id % 2 else 1) for _ in range(4)])
        for vec_id in range(30)
    ]
    for k in (3, 25):
        assert search(
            spark, rows, k, head_length=1, saturate=size > 2**32
        ) == brute_force(rows, k)


def test_score_overflow_raises_only_within_top_k(spark):
    rows = [(0, [1.0]), (1, [2.0]), (2, [-1e30]), (3, [-1e29])]
    assert search(spark, rows, 1) == Counter([(0, 1, 1, 256 * 512)])
    with pytest.raises(SparkRuntimeException, match="query 0 does not fit"):
        search(spark, rows, 2)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert not search(spark, rows, 5)
