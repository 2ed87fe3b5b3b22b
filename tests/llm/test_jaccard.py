"""Tests that the prefix-tree similarity join finds the same pairs and groups as an all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfleet.llm import jaccard
from tallyfleet.llm.jaccard import _CorpusStages
from tallyfleet.llm.prefix_tree import PrefixTree
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, edge_case_rows, random_text, table


def make_near_duplicate_rows(seed: int) -> list[tuple[int, str]]:
    """Generate edited copies above and below the threshold, sliding windows, and a shared prefix with varying suffixes."""
    rng, texts = random.Random(seed), []
    for cluster in range(6):
        original = random_text(seed * 100 + cluster, rng.choice([8, 30, 70])).split()
        for _ in range(30):
            words = original[rng.randrange(3) :]
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice("xyz")
            texts.append(" ".join(words))
    source_words = random_text(seed, 400).split()
    texts += [" ".join(source_words[start : start + 60]) for start in range(0, 300, 5)]
    texts += [
        f"{random_text(-1, 50)} {random_text(1000 + i, i % 20)}" for i in range(60)
    ]
    texts += rng.choices(texts, k=40)
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def find_duplicate_groups(spark, rows, config=jaccard.SimilarityConfig()) -> Counter:
    return to_multiset(
        jaccard.find_near_duplicates(table(spark, rows), config),
        "doc_id",
        "n_shingles",
        "component_id",
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11)), min_size=1, max_size=25),
    st.sampled_from([1, 50, 80, 100]),
)
def test_prefix_tree_finds_every_similar_pair_once(sets, percent):
    tree = PrefixTree(
        [np.array(sorted(elements), np.uint64) for elements in sets], percent
    )
    actual = [
        (*sorted((left, right)), overlap)
        for left, *matches in tree.pairs()
        for right, overlap in zip(*matches)
    ]
    edges = brute_force.links(sets, percent)
    assert sorted(actual) == sorted((a, b, len(sets[a] & sets[b])) for a, b in edges)
    rows = [
        (doc_id, " ".join(map(str, elements))) for doc_id, elements in enumerate(sets)
    ]
    expected = [
        component for *_, component in brute_force.near_duplicates(rows, 1, percent)
    ]
    assert tree.connect(np.arange(len(sets))).tolist() == expected


@pytest.mark.parametrize(
    "similarity",
    [
        jaccard.SimilarityConfig(),
        jaccard.SimilarityConfig(part_weight=2500, cell_bits=6),
        jaccard.SimilarityConfig(
            shingle_words=2, percent=90, part_weight=6000, cell_bits=16
        ),
    ],
)
def test_groups_are_independent_of_block_partitioning_and_shingle_order(
    spark, similarity
):
    rows = make_near_duplicate_rows(similarity.cell_bits) + edge_case_rows()
    expected = brute_force.near_duplicates(
        rows, similarity.shingle_words, similarity.percent
    )
    assert find_duplicate_groups(spark, rows, similarity) == Counter(expected)


def make_shared_paragraph_rows(count: int) -> list[tuple[int, str]]:
    """Generate texts that sample 9-11 of 40 paragraphs. Every tenth reorders the previous text and may shorten it."""
    rng = random.Random(count)
    paragraphs = [random_text(seed, 40 + seed) for seed in range(40)]
    selections = []
    for doc_id in range(count):
        source = selections[-1] if doc_id % 10 == 9 else paragraphs
        selections.append(rng.sample(source, min(rng.randint(9, 11), len(source))))
    return list(enumerate(map("\n".join, selections)))


def test_splitting_skewed_blocks_is_exact_and_replicates_fewer_rows_than_pairing(
    spark, monkeypatch
):
    rows = make_shared_paragraph_rows(800)
    config = jaccard.SimilarityConfig(part_weight=20_000)
    join_tiles = _CorpusStages._join_tiles
    row_counts = []

    def join_tiles_spy(corpus, tiles, *args):
        row_counts.append(tiles.count())
        return join_tiles(
            corpus, tiles if len(row_counts) < 4 else tiles.limit(0), *args
        )

    monkeypatch.setattr(_CorpusStages, "_join_tiles", join_tiles_spy)
    expected = brute_force.near_duplicates(rows)
    assert find_duplicate_groups(spark, rows, config) == Counter(expected)
    assert len({component for *_, component in expected}) < 0.96 * len(rows)
    monkeypatch.setattr(jaccard, "_CROWDED_PARTS", len(rows))
    _CorpusStages(table(spark, rows), config).components()
    _, n_rows_with_splitting, _, n_rows_with_pairing = row_counts
    assert n_rows_with_splitting < n_rows_with_pairing / 3


def test_threshold_boundary_tokenization_and_short_texts(spark):
    texts = [
        "a b c d e f g h i",
        "A\tb\nc\x0bd\x0ce\rf  g h",
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7",
    ]
    texts += [
        "x y",
        " X  Y ",
        "x y z",
        "É",
        "é",
        "x\xa0y",
        "q q q q q q q",
        "q q q q q",
        "q q q q",
        "",
        "",
    ]
    shingle_counts = [5, 4, 4, 3, 1, 1, 1, 1, 1, 1, 1, 1, 1, 0, 0]
    components = [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10, 10, 12, 13, 14]
    assert find_duplicate_groups(spark, enumerate(texts)) == Counter(
        zip(range(15), shingle_counts, components)
    )


def test_finds_all_similar_pairs_of_equivalence_classes(spark):
    rows = make_near_duplicate_rows(1)
    membership, pairs = jaccard.find_similar_pairs(
        table(spark, rows), jaccard.SimilarityConfig(part_weight=8000)
    )
    class_ids = {brute_force.shingles(text): doc_id for doc_id, text in reversed(rows)}
    sets = sorted(class_ids, key=class_ids.get)
    similar_sets = [(sets[a], sets[b]) for a, b in brute_force.links(sets)]
    assert to_multiset(pairs) == Counter(
        (class_ids[a], class_ids[b], len(a & b), len(a | b)) for a, b in similar_sets
    )
    expected_membership = Counter(
        (doc_id, class_ids[brute_force.shingles(text)]) for doc_id, text in rows
    )
    assert to_multiset(membership, "doc_id", "class_id") == expected_membership


def test_drop_near_duplicates_keeps_first_full_row_per_group(spark):
    text = random_text(1, 100)
    expected_rows = [
        (1, None),
        (2, ""),
        (3, text),
        (None, "alone"),
        (7, "one"),
        (7, "another"),
    ]
    docs = table(
        spark,
        [*expected_rows, (3, text), (4, f"{text} more"), (None, text), (None, "alone")],
    )
    assert to_multiset(jaccard.drop_near_duplicates(docs)) == to_multiset(
        table(spark, expected_rows)
    )
    assert jaccard.drop_near_duplicates(table(spark, [])).count() == 0
