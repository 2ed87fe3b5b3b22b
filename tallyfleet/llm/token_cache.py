"""Tokenise documents using a vocabulary file, with a word-level cache in front of the tokenizer.

The file is either a byte-level BPE rank file or a `tokenizers` JSON file. Token ids match those of the uncached
tokenizer as long as no token crosses the boundary before a word's leading space. This holds for byte-level BPE and
for tokenizers that discard whitespace.
"""

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyfleet.llm.arrays import Ragged
from tallyfleet.llm.bpe import BytePairCodec
from tallyfleet.llm.merging import ID_TYPE, PairMerger, PieceCache, encode_by_pieces
from tallyfleet.llm.pretokenize import Char, code_point_classes, decode_code_points

# Lookup table of the UTF-8 lead bytes of all whitespace characters.
_MAY_START_WHITESPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)

# Characters that are unchanged by Unicode composition and lowercase to a single character, excluding those that
# start contractions and special tokens.
_PLAIN_CHARS = "".join(
    char
    for char in map(chr, range(0x300))
    if len(char.lower()) == 1 and char not in "'<"
)
_PLAIN_WORD_PATTERN = (
    "^[" + "".join(f"\\x{{{ord(char):x}}}" for char in _PLAIN_CHARS) + "]*$"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class CachedTokenizer:
    """Splits texts before each word's leading space and runs the underlying tokenizer only on cache misses."""

    def __init__(self, vocabulary: bytes):
        encoder = (
            _LibraryTokenizer(vocabulary)
            if vocabulary.lstrip()[:1] == b"{"
            else BytePairCodec(vocabulary)
        )
        self.greatest_id = encoder.greatest_id
        self._cache = PieceCache(encoder.encode_uncached)

    def encode(self, texts: Ragged, end_id: int) -> Ragged:
        """Return the token ids of each UTF-8 text, with `end_id` appended."""
        data = texts.values
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        is_start = np.zeros(len(data) + 1, bool)
        is_start[space_offsets] = ~_MAY_START_WHITESPACE[data[space_offsets + 1]]
        is_start[texts.offsets - 1] = False
        is_start[texts.offsets] = True
        ids = encode_by_pieces(texts, np.flatnonzero(is_start[:-1]), self._cache.encode)
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids.offsets)),
        )


@lru_cache(maxsize=1)
def cached_tokenizer(vocabulary: bytes) -> CachedTokenizer:
    """Return this worker's tokenizer for the given vocabulary file contents. Its cache persists across tasks."""
    return CachedTokenizer(vocabulary)


class _LibraryTokenizer:
    """Wraps a `tokenizers` tokenizer, keeping its default special token handling.

    The library spends most of its time on rare words. If the model is a lowercasing BPE with an end-of-word suffix
    and matches `_EndOfWordBpeEncoder` on all of `_PLAIN_CHARS`, words made of those characters use that vectorised
    fast path instead.
    """

    _WORDS_PER_CALL = 2048

    def __init__(self, vocabulary: bytes):
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.greatest_id = max(self._tokenizer.get_vocab().values())
        self._bulk = None
        if (model := json.loads(vocabulary)["model"]).get("end_of_word_suffix"):
            encoder = _EndOfWordBpeEncoder(model)
            samples = pa.array(
                [f" The{char}rest{char}{char}12{char}?!" for char in _PLAIN_CHARS]
            )
            if all(
                map(np.array_equal, encoder.encode(samples), self._by_library(samples))
            ):
                self._bulk = encoder

    def encode_uncached(self, words: Ragged) -> Ragged:
        """Return the token ids of each UTF-8 word."""
        strings = words.to_binary().cast(pa.large_string())
        if self._bulk is None:
            return self._by_library(strings)
        is_plain = pc.match_substring_regex(strings, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded_parts = self._by_library(strings.filter(~is_plain)), self._bulk.encode(
            strings.filter(is_plain)
        )
        indices = (
            np.where(
                is_plain,
                np.cumsum(is_plain) + np.count_nonzero(~is_plain),
                np.cumsum(~is_plain),
            )
            - 1
        )
        return Ragged.of_lists(
            pa.concat_arrays([ids.to_lists() for ids in encoded_parts]).take(indices)
        )

    def _by_library(self, words: pa.Array) -> Ragged:
        ids = [np.empty(0, ID_TYPE)]
        word_ids = [np.empty(0, np.int64)]
        for start in range(0, len(words), self._WORDS_PER_CALL):
            batch = words.slice(start, self._WORDS_PER_CALL).to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            word_ids.append(start + np.array(encoding.word_ids, np.int64))
        return Ragged(
            np.concatenate(ids),
            np.searchsorted(np.concatenate(word_ids), np.arange(len(words) + 1)),
        )


class _EndOfWordBpeEncoder:
    """Lowercases, drops whitespace, and applies BPE separately to each letter run, punctuation run and digit."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        pair_ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._merger = PairMerger(
            pair_ranks, [vocabulary[left + right] for left, right in pairs]
        )
        # Byte-level vocabularies map printable non-space bytes to themselves, and the rest sequentially from U+0100.
        substitutes = map(chr, range(0x100, 0x200))
        byte_chars = [
            char if char.isprintable() and char != " " else next(substitutes)
            for char in map(chr, range(256))
        ]
        self._inner_ids, self._last_ids = (
            np.array([vocabulary.get(char + suffix, 0) for char in byte_chars], ID_TYPE)
            for suffix in ("", model["end_of_word_suffix"])
        )

    def encode(self, words: pa.Array) -> Ragged:
        """Return the token ids of each word. Words must contain only `_PLAIN_CHARS`."""
        lowercased = Ragged.of_bytes(pc.utf8_lower(words))
        code_points, byte_offsets, is_word_start = decode_code_points(lowercased)
        classes = code_point_classes().take(code_points)
        is_start = is_word_start[:-1] | (classes == np.uint8(Char.NUMBER))
        is_start[1:] |= classes[1:] != classes[:-1]
        run_starts = np.flatnonzero(is_start)
        bounds = np.append(byte_offsets[run_starts], len(lowercased.values))
        non_space = classes[run_starts] != np.uint8(Char.WHITE)
        starts = bounds[:-1][non_space]
        last_offsets = bounds[1:][non_space] - 1
        symbols = self._inner_ids.take(lowercased.values)
        symbols[last_offsets] = self._last_ids.take(lowercased.values[last_offsets])
        ids = self._merger.merge(symbols, starts, last_offsets + 1 - starts)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(starts, lowercased.offsets)]
        )
