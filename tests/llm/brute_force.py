"""Brute-force reference implementations built on the standard library and the tokenizer libraries."""

import base64
import re
from collections import defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from tallyfleet.llm.token_cache import resolve_tokenizer_path

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def rank_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    entries = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(text: str, name: str = "word_bpe_49k.json") -> list[int]:
    if name.endswith(".tiktoken"):
        return rank_encoding(name).encode_ordinary(text)
    return _load_reference_tokenizer(name).encode(text, add_special_tokens=False).ids


def _digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(_digits(value)) <= 19
            and _passes_luhn(_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def links(sets: list[frozenset], threshold_percent: int = 80) -> set[tuple[int, int]]:
    """Return the index pairs of overlapping sets whose Jaccard similarity is at least `threshold_percent`."""
    inverted_index = defaultdict(list)
    for index, elements in enumerate(sets):
        for element in elements:
            inverted_index[element].append(index)
    candidate_pairs = {
        pair
        for indices in set(map(tuple, inverted_index.values()))
        for pair in combinations(indices, 2)
    }
    return {
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    }


def near_duplicates(
    rows: list[tuple], width: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    """Cluster near-duplicate documents and return (doc_id, n_shingles, component_id) for each (doc_id, text)."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for a, b in links(shingle_sets, threshold_percent):
        if components[a] is not components[b]:
            for index in (merged := components[a] | components[b]):
                components[index] = merged
    component_ids = [
        min({rows[index][0] for index in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingle_set), component_id)
        for (doc_id, _), shingle_set, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]
