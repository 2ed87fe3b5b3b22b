"""The automata accept what Python's regular expressions match. All credentials here are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfleet.llm.arrays import Ragged
from tallyfleet.llm.automaton import anchored, compile_reverse_dfa
from tallyfleet.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    Rule,
    Scanner,
    find_secrets,
)
from tests.llm.brute_force import secret_spans
from tests.llm.corpus import edge_case_rows, table

BASE_SCANNER = Scanner(BASE_RULES)
FRAGMENTS = [
    *"=:\"' \né😀_K",
    "token",
    "PassWord",
    "api",
    "key",
    "secret",
    "AKIA",
    "ABCD1234",
    "0123abcdef",
    "toKen",
]

patterns = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", r"\d", "(?i:A)"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["*", "+", "?", "{2}", "{1,3}"])
    ),
    max_leaves=5,
)


def scan(scanner, texts) -> list[list[tuple]]:
    return [
        [span[:3] for span in spans]
        for spans in scanner.scan(Ragged.of_bytes(pa.array(texts, pa.string())))
    ]


@settings(max_examples=150, deadline=None)
@given(patterns, st.text("abA1\n", max_size=7))
def test_automata_match_python_regex(pattern, text):
    def get_match_ends(start):
        return [
            end
            for end in range(start, len(text) + 1)
            if re.fullmatch(pattern, text[start:end])
        ]

    assert list(anchored(pattern).match_ends(text.encode(), 0)) == get_match_ends(0)
    reverse_dfa = compile_reverse_dfa([pattern])
    states = reverse_dfa.run(np.frombuffer(text.encode()[::-1], np.uint8))[::-1]
    assert reverse_dfa.accepts[states, 0].tolist() == [
        bool(get_match_ends(start)) for start in range(len(text))
    ]


def test_equivalent_patterns_minimise_to_same_state_count():
    assert (
        len(anchored("(a|b)*abb").moves) == len(anchored("(a*b*)*ab(b|b)").moves) == 5
    )


@pytest.mark.parametrize("secret", ["^a", r"a\b", r"(a)\1", "a(?=b)", "a+?", "a*"])
def test_rejects_unsupported_patterns(secret):
    with pytest.raises(ValueError):
        Scanner([Rule("odd", secret)])


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), max_size=8)
)
def test_spans_match_regex_reference(texts):
    assert scan(BASE_SCANNER, texts) == list(map(secret_spans, texts))


def test_matches_across_lanes_and_at_text_boundaries():
    texts = [
        "token:token:abcdefg",
        "a" * 23,
        "a",
        "token",
        "=abcdefg",
        "f" * 9000,
        f"secret{' ' * 3500}= 'abcdef'",
    ]
    texts += [
        f"{'é' * offset} api_key: \"AKIA{'0' * 24}\"" for offset in range(0, 700, 3)
    ]
    assert scan(BASE_SCANNER, texts) == list(map(secret_spans, texts))


def test_detects_known_secret_formats():
    examples = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
        "web_token": "eyJtYWRlIjoidXAifQ.eyJtYWRlIjoidXAifQ.bWFkZXVw",
        "bearer": "Bearer " + "madeUp" * 6,
        "url_password": "://nobody:madeup@",
        "code_host_token": "ghp_" + "madeUp" * 6,
        "chat_token": "xoxb-" + "made-up" * 3,
    }
    actual = scan(
        Scanner(FORMAT_RULES),
        [f"<{text}>" for text in examples.values()] + ["Bearer of bad news"],
    )
    assert actual == [[(kind, 1, len(text) + 1)] for kind, text in examples.items()] + [
        []
    ]


def test_find_secrets_returns_spans_for_every_row(spark):
    rows = [
        *edge_case_rows(),
        *[(10, "😀 password = 'hunter22'")] * 2,
        (None, "0" * 40),
    ]
    actual = find_secrets(table(spark, rows)).collect()
    expected = Counter(
        (doc_id, tuple(secret_spans(text or ""))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(span[:3] for span in row.spans)) for row in actual)
        == expected
    )
    assert {row.spans[0].secret_start for row in actual if row.doc_id == 10} == {
        len("😀 password = '")
    }
    assert find_secrets(table(spark, [])).count() == 0
