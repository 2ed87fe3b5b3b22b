"""Tests for exact deduplication: chunk recipe round trips, chunk ID collisions and grouping of identical texts."""

import hashlib
from collections import Counter
from itertools import batched

import pyarrow as pa
import pytest

from tallyfleet.llm import exact_dedup
from tallyfleet.llm.arrays import Ragged
from tallyfleet.llm.chunking import Chunker
from tests.llm.corpus import to_multiset, edge_case_rows, random_text, table

SMALL_CHUNKER = Chunker(smallest=32, spacing=32, largest=128)


def split_into_chunks(texts) -> list[list[bytes]]:
    return list(SMALL_CHUNKER.split(Ragged.of_bytes(pa.array(texts))))


def test_chunks_are_bounded_and_independent_of_adjacent_texts():
    texts = [random_text(1, 500), "", "a" * 1000, "short", random_text(1, 500)]
    for text, chunks in zip(texts, split_into_chunks(texts)):
        assert b"".join(chunks) == text.encode() and [chunks] == split_into_chunks(
            [text]
        )
        assert all(32 <= len(chunk) <= 128 for chunk in chunks[:-1])


def test_insertion_changes_only_nearby_chunks():
    original, edited = split_into_chunks(
        [random_text(1, 2000), "inserted " + random_text(1, 2000)]
    )
    assert len(original) > 100 and len(set(edited) - set(original)) <= 4


def test_recipes_and_distinct_chunks_reconstruct_every_text(spark):
    docs = table(spark, edge_case_rows())
    chunk_store = dict(exact_dedup.distinct_chunks(docs, SMALL_CHUNKER, 8).collect())
    recipes = exact_dedup.build_chunk_recipes(docs, SMALL_CHUNKER, 8).collect()
    restored = [
        b"".join(
            chunk_store[bytes(chunk_id)] for chunk_id in batched(row.recipe, 8)
        ).decode()
        for row in recipes
    ]
    assert Counter(restored) == Counter(text or "" for _, text in edge_case_rows())


@pytest.mark.parametrize("id_bytes", [1, 12])
def test_groups_identical_texts_despite_chunk_id_collisions(spark, id_bytes):
    first, second = split_into_chunks([random_text(1, 100)])[0][:2]
    texts = (
        [str(number) for number in range(600)]
        + ["Case", "case", "case ", "é", "é"]
        + [random_text(2, 300)] * 300
    )
    texts += [
        (first + second).decode(errors="ignore"),
        (second + first).decode(errors="ignore"),
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 100)]
    actual = exact_dedup.find_exact_duplicates(
        table(spark, rows), SMALL_CHUNKER, id_bytes
    )

    def summarize_group(text):
        ids = [doc_id for doc_id, other in rows if (other or "") == text]
        return (
            max(set(ids) - {None}, default=None),
            len(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    groups = {text: summarize_group(text) for text in {text or "" for _, text in rows}}
    expected = Counter((doc_id, *groups[text or ""]) for doc_id, text in rows)
    assert (
        to_multiset(actual, "doc_id", "keep_id", "group_size", "text_sha256")
        == expected
    )
    assert to_multiset(
        actual.filter("kept"), "doc_id", "group_size", "text_sha256"
    ) == Counter(groups.values())


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (4, "c"),
        (4, "d"),
    ]
    expected = table(spark, [(2, ""), (3, "a"), (None, "b"), (4, "c"), (4, "d")])
    assert to_multiset(
        exact_dedup.drop_exact_duplicates(table(spark, rows))
    ) == to_multiset(expected)
    assert exact_dedup.drop_exact_duplicates(table(spark, [])).count() == 0
