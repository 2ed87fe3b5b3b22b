"""Detect passwords, keys and tokens in a single pass over the bytes, using one combined DFA for all rules."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfleet.llm.arrays import Ragged
from tallyfleet.llm.automaton import SEPARATOR, anchored, compile_reverse_dfa
from tallyfleet.llm.documents import Columns, map_texts, select_texts


@dataclass(frozen=True)
class Rule:
    """A detection rule: the prefix pattern `lead` immediately followed by the pattern `secret`, both greedy.

    A match whose secret is shorter than `min_length` bytes is discarded, and scanning resumes after it.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        secret=r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    # The minimum length is part of the pattern; otherwise every letter from a to f would be a candidate match.
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented credential formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    Rule("bearer", lead=r"Bearer +", secret=r"[A-Za-z0-9+/_.=-]+", min_length=32),
    Rule("url_password", lead=r"://[\w.%-]+:", secret=r"[\w.%+!$*-]+@", min_length=5),
    Rule("code_host_token", r"gh[oprsu]_[A-Za-z0-9]+", min_length=40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", min_length=24),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return doc_id and `spans`, an array of (kind, start, end, secret_start), for each row, without a shuffle.

    Matches of the same rule are leftmost and non-overlapping; matches of different rules may overlap. A span covers
    both the prefix and the secret. Offsets are in code points, with an exclusive end. Spans are sorted by start, then
    by rule.

    Null or empty texts have no spans, and long texts are scanned in full. Duplicate rows and null ids are preserved.
    Empty input returns an empty DataFrame.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(Scanner(rules))

    def scan_batch(batch: pa.RecordBatch, texts: Ragged) -> Columns:
        return batch["doc_id"], broadcast_scanner.value.scan(texts)

    schema = "doc_id long, spans array<struct<kind string, start int, end int, secret_start int>>"
    return map_texts(select_texts(docs, repair=True), scan_batch, schema)


class Scanner:
    """A compiled rule set. The combined DFA runs in reverse to find the start offsets of matches for all rules."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = tuple(rules)
        self._finder = compile_reverse_dfa(
            [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
        )
        self._parts = [(anchored(rule.lead), anchored(rule.secret)) for rule in rules]
        if self._finder.accepts[self._finder.start].any():
            raise ValueError("a rule must not match the empty text")

    def scan(self, texts: Ragged) -> list[list[tuple[str, int, int, int]]]:
        """Return the matched spans for each UTF-8 text."""
        data = np.insert(texts.values, texts.offsets[1:], SEPARATOR)
        text_starts = texts.offsets[:-1] + np.arange(len(texts.offsets) - 1)
        states = self._finder.run(data[::-1])[::-1]
        match_starts = np.flatnonzero(self._finder.accepts.any(axis=1).take(states))
        raw_bytes, matches = data.tobytes(), []
        for rule_idx, is_accepted in enumerate(
            self._finder.accepts[states[match_starts]].T
        ):
            matches += self._matches(rule_idx, raw_bytes, match_starts[is_accepted])

        spans = [[] for _ in text_starts]
        continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)
        for start, rule_idx, end, secret_start in sorted(matches):
            text_idx = np.searchsorted(text_starts, start, "right") - 1
            byte_offsets = np.array([text_starts[text_idx], start, end, secret_start])
            char_offsets = byte_offsets - np.searchsorted(
                continuation_offsets, byte_offsets
            )
            spans[text_idx].append(
                (
                    self._rules[rule_idx].kind,
                    *(char_offsets[1:] - char_offsets[0]).tolist(),
                )
            )
        return spans

    def _matches(
        self, rule_idx: int, raw_bytes: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the rule's greedy match at each start offset, skipping offsets inside the previous match."""
        (prefix, secret), end = self._parts[rule_idx], 0
        for start in starts.tolist():
            if start < end:
                continue
            secret_start, end = max(
                (mid, stop)
                for mid in prefix.match_ends(raw_bytes, start)
                for stop in secret.match_ends(raw_bytes, mid)
            )
            if end - secret_start >= self._rules[rule_idx].min_length:
                yield start, rule_idx, end, secret_start
