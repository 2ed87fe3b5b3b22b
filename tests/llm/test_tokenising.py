"""Test that pre-tokenisation, BPE merging and caching match the reference tokenizers and decode losslessly."""

import sys
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfleet.llm import bpe
from tallyfleet.llm.arrays import Ragged
from tallyfleet.llm.merging import ID_TYPE, PieceCache
from tallyfleet.llm.pretokenize import find_piece_starts
from tallyfleet.llm.token_cache import CachedTokenizer, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, edge_case_rows, random_text, table

RANKS_FILE = "byte_bpe_50k.tiktoken"
FRAGMENTS = [
    *"' 'stmdrevlS\n\t\xa0 \x1c\x85.,!1²٣é漢😀\x00İΣ́",
    "  ",
    "'re",
    "'ll",
    " the",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)
any_texts = edge_case_texts | st.lists(st.text(max_size=40), max_size=4)


def to_ragged(texts) -> Ragged:
    return Ragged.of_bytes(pa.array(texts, pa.string()))


def listed(ragged: Ragged) -> list[list[int]]:
    return [row.tolist() for row in ragged.rows()]


@cache
def loaded(kind, name):
    return kind(Path(resolve_tokenizer_path(name)).read_bytes())


@settings(max_examples=400, deadline=None)
@given(edge_case_texts)
def test_pieces_match_split_pattern(texts):
    raw = "".join(texts).encode()
    pieces = [
        raw[start:end].decode()
        for start, end in pairwise([*find_piece_starts(to_ragged(texts)), len(raw)])
    ]
    assert pieces == [
        piece
        for text in texts
        for piece in regex.findall(brute_force.SPLIT_PATTERN, text)
    ]


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(max_examples=150, deadline=None)
@given(any_texts)
def test_token_ids_match_reference_and_round_trip(name, texts):
    codec = loaded(bpe.BytePairCodec, name)
    ids = codec.encode(to_ragged(texts))
    assert listed(ids) == [
        brute_force.reference_token_ids(text, name) for text in texts
    ]
    assert [row.tobytes().decode() for row in codec.decode(ids).rows()] == texts


def test_unicode_character_classes_match_reference():
    code_points = [*range(0xD800), *range(0xE000, 0x34000), sys.maxunicode]
    text = "".join(f"{char}'s " for char in map(chr, code_points))
    assert listed(loaded(bpe.BytePairCodec, RANKS_FILE).encode(to_ragged([text]))) == [
        brute_force.reference_token_ids(text, RANKS_FILE)
    ]


@pytest.mark.parametrize("length", [15, 16, 17, 63, 64, 65, 20_000])
def test_piece_length_boundaries(length):
    texts = [char * length for char in "a -9"] + [
        random_text(length, length).replace(" ", "")[:length]
    ]
    expected = [brute_force.reference_token_ids(text, RANKS_FILE) for text in texts]
    assert (
        listed(loaded(bpe.BytePairCodec, RANKS_FILE).encode(to_ragged(texts)))
        == expected
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", RANKS_FILE])
@settings(max_examples=150, deadline=None)
@given(
    any_texts
    | st.lists(st.text(st.characters(max_codepoint=0x310), max_size=30), max_size=4)
)
def test_cached_tokenizer_matches_reference(name, texts):
    ids = loaded(CachedTokenizer, name).encode(to_ragged(texts), end_id=1)
    assert listed(ids) == [
        [*brute_force.reference_token_ids(text, name), 1] for text in texts
    ]


def test_small_cache_handles_collisions_and_resets():
    piece_cache = PieceCache(
        lambda pieces: Ragged(pieces.values.astype(ID_TYPE), pieces.offsets), 3, 150
    )
    for seed in range(30):
        words = [
            *random_text(seed % 7, 1 + seed).split(),
            "a",
            "a\x00",
            "\x00",
            "fifteen bytes..",
            "fifteen bytes..+",
        ]
        assert listed(piece_cache.encode(to_ragged(words))) == [
            list(word.encode()) for word in words
        ]


@pytest.mark.parametrize("n_words", [0, 2**14 - 1, 2**14, 2**15 + 1])
def test_cache_encodes_each_piece_once_across_blocks(n_words):
    cache_misses = []

    def encode_as_bytes(pieces: Ragged) -> Ragged:
        cache_misses.extend(piece.tobytes().decode() for piece in pieces.rows())
        return Ragged(pieces.values.astype(ID_TYPE), pieces.offsets)

    piece_cache = PieceCache(encode_as_bytes)
    words = [f"w{i % 97}" for i in range(n_words)]
    for _ in range(2):
        assert listed(piece_cache.encode(to_ragged(words))) == [
            list(word.encode()) for word in words
        ]
    assert sorted(cache_misses) == sorted(set(words))


def test_documents_round_trip_with_token_offsets(spark):
    encoded_df = bpe.encode_documents(
        table(spark, edge_case_rows()), resolve_tokenizer_path(RANKS_FILE), decode=True
    )
    encoding = brute_force.rank_encoding()
    for row in encoded_df.collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == encoding.encode_ordinary(row.decoded.decode())
        tokens = [
            row.decoded[start:end] for start, end in pairwise([0, *row.token_ends])
        ]
        assert tokens == encoding.decode_tokens_bytes(ids)
    expected = Counter(
        (doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()
    )
    assert (
        to_multiset(
            bpe.decode_documents(encoded_df, resolve_tokenizer_path(RANKS_FILE))
        )
        == expected
    )


def test_handles_invalid_utf8_and_empty_input(spark):
    # The test input is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.encode_documents(
            invalid_df, resolve_tokenizer_path(RANKS_FILE), decode=True
        )
        .first()
        .decoded.decode()
        == "a�b"
    )
    assert (
        bpe.encode_documents(
            table(spark, []), resolve_tokenizer_path(RANKS_FILE)
        ).count()
        == 0
    )
