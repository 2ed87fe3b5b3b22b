"""Tests that packing is valid, lossless, at least as dense as best-fit decreasing, and independent of partitioning."""

import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np

from tallyfleet.llm.grouping_ga import GeneticPacker
from tallyfleet.llm.packing import IslandConfig, assemble_sequences, pack_documents
from tallyfleet.llm.token_cache import resolve_tokenizer_path
from tests.llm.brute_force import reference_token_ids
from tests.llm.corpus import to_multiset, edge_case_rows, random_text, table


def pack(docs, capacity, **options):
    return pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), capacity, 1, **options
    )


def expected_pieces(rows, capacity) -> Counter:
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = np.array([*reference_token_ids(text or ""), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            pieces[doc_id, piece_index, start, len(piece), zlib.crc32(piece)] += 1
    return pieces


def count_valid_sequences(placements, rows, capacity) -> int:
    assert Counter(piece[:5] for piece in placements) == expected_pieces(rows, capacity)
    sorted_pieces = sorted(
        placements, key=lambda piece: (piece.sequence_id, piece.offset)
    )
    sequences = [
        list(pieces)
        for _, pieces in groupby(sorted_pieces, lambda piece: piece.sequence_id)
    ]
    for pieces in sequences:
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return len(sequences)


def test_crossover_preserves_injected_bins_and_unassigns_only_displaced_items():
    packer = GeneticPacker(np.random.default_rng(0).integers(10, 60, 400), 100, (0,))
    _, recipient, donor = packer.founders(3)
    child = packer.inject(recipient, donor)
    injected = child > recipient.max()
    assert injected.any() and (np.isin(donor, donor[injected]) == injected).all()
    assert packer.fills(donor)[donor[injected]].min() >= np.median(packer.fills(donor))
    assert ((child < 0) == (np.isin(recipient, recipient[injected]) & ~injected)).all()


def test_genetic_algorithm_beats_best_fit_decreasing_on_adversarial_input(spark):
    # These lengths fill exactly 18 sequences, but best-fit decreasing needs 22.
    lengths = [51] * 12 + [27] * 12 + [26] * 12 + [23] * 12 + [22] * 12
    rows = [(doc_id, "a " * (length - 1)) for doc_id, length in enumerate(lengths)]
    packer = GeneticPacker(np.array(lengths), 100, (0,))
    placements = pack(
        table(spark, rows),
        100,
        islands=IslandConfig(generations=150, population=6, epochs=3),
    ).collect()
    assert (
        count_valid_sequences(placements, rows, 100)
        < packer.cost(packer.founders(1)[0])[0]
    )


def test_multi_pool_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rows = [(doc_id, random_text(doc_id, doc_id**2 % 53)) for doc_id in range(1500)]
    placements = pack(table(spark, rows), 512, islands=IslandConfig(pool_size=200))
    lower_bound = -(-sum(piece[3] for piece in expected_pieces(rows, 512)) // 512)
    assert count_valid_sequences(placements.collect(), rows, 512) <= lower_bound + 1
    assert to_multiset(placements) == to_multiset(
        pack(
            table(spark, rows[::-1], partitions=1),
            512,
            islands=IslandConfig(pool_size=200),
        )
    )


def test_packing_and_assembly_preserve_token_ids_on_edge_cases(spark):
    rows = [*edge_case_rows(), (10, "a " * 255), (11, "a " * 256)]
    pieces = pack(table(spark, rows), 256, with_ids=True)
    placements = pieces.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces).collect()
    }
    assert count_valid_sequences(placements, rows, 256) == len(sequences)
    for piece in placements:
        assert (
            zlib.crc32(
                sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            )
            == piece.ids_crc32
        )


def test_underfilled_pools_terminate_and_empty_input_returns_no_rows(spark):
    rows = [(1, None)] * 40
    assert (
        count_valid_sequences(
            pack(table(spark, rows), 64, islands=IslandConfig(pool_size=10)).collect(),
            rows,
            64,
        )
        == 4
    )
    assert pack(table(spark, []), 64).count() == 0
