"""Tests that strict PII formats match reference regexes and that context patterns detect values the formats miss.

All addresses, numbers and names are synthetic.
"""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallyfleet.llm import pii
from tests.llm.brute_force import personal_spans
from tests.llm.corpus import to_multiset, edge_case_rows, random_text, table

FRAGMENTS = [*"@.-+ ()_é😀\n", "a", "1", "0", "255", "256", "007", "x.y"]
FRAGMENTS += ["a@b.c", "1.2.3.4", "+49 30", "4111111111111111"]


def find_pii_values(spark, rows, **options) -> set[tuple[str, str]]:
    spans = (
        pii.find_pii(table(spark, rows), **options)
        .filter("kind LIKE '%like'")
        .collect()
    )
    return {
        (span.kind, dict(rows)[span.doc_id][span.start : span.end]) for span in spans
    }


def test_strict_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (202) 555-0100.",
    ]
    texts += ["1" * 3000, "1 " * 20_000, "a@" + "b." * 20_000, "😀 10.0.0.1 " * 3000]
    rows = [
        *enumerate(texts, 100),
        *edge_case_rows(),
        *[(None, "to a@b.c"), (9, "a@b.c a@b.c")] * 2,
        (9, "x a@b.c"),
    ]
    docs = table(spark, rows)
    actual = pii.spans_per_document(
        docs, pii.find_pii(docs, settings=pii.BootstrapConfig(steps=0))
    ).collect()

    def get_strict_spans(spans):
        return tuple(
            sorted(
                (span.kind, span.start, span.end)
                for span in spans
                if span.kind in pii.BASE_KINDS
            )
        )

    expected = Counter(
        (doc_id, tuple(sorted(personal_spans(text or "")))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, get_strict_spans(row.spans)) for row in actual) == expected
    )


def test_confidence_propagates_from_seeds_over_two_steps(spark):
    texts = [
        f"Please call us on +1 202 555 01{number:02} today" for number in range(30)
    ]
    texts += [f"Please call us on (202) 555-015{number} today" for number in range(6)]
    texts += [f"Fax: (202) 555-015{number}" for number in range(6)]
    texts += ["Fax: 555-0199", "Order 20240117 shipped", "Version 10.4.2024 is out"]
    rows = list(enumerate(texts))
    first_step_values = {
        ("phone_like", f"(202) 555-015{number}") for number in range(6)
    }
    assert (
        find_pii_values(spark, rows, settings=pii.BootstrapConfig(steps=1))
        == first_step_values
    )
    assert find_pii_values(spark, rows) == first_step_values | {
        ("phone_like", "555-0199")
    }


def test_bootstrap_handles_five_step_chain_long_value_and_distant_label(spark):
    labels = ["alpha", "beta", "gamma", "delta", "x" * 90]
    values = [[f"10.0.0.{number}" for number in range(20)]]
    values += [
        [f"ID-{step}-{number:03}" for number in range(30 - 4 * step)]
        for step in range(1, 5)
    ]
    values += [["7" + "z" * 299]]
    texts = [
        f"{label}:{' ' * 100}{value}"
        for step, label in enumerate(labels)
        for value in sum(values[step:][:2], [])
    ]
    texts += [f"y{labels[4]}: another_label"]
    actual = find_pii_values(
        spark, list(enumerate(texts)), settings=pii.BootstrapConfig(unknown_weight=0.1)
    )
    assert actual == {("ip_like", value) for value in sum(values[1:], [])}


def test_bootstrap_matches_reference_fixed_point_iteration(spark):
    """Each synthetic line is three words, a value and a word, so its context patterns are known without parsing."""
    rng = random.Random(3)
    config = pii.BootstrapConfig(min_confidence=0.6)
    values = [
        f"10.0.0.{n}" if n < 12 else f"u{n}@example.com" if n >= 108 else f"ref_{n:04}"
        for n in range(120)
    ]
    values_by_pattern, texts = defaultdict(set), []
    for _ in range(700):
        index = rng.randrange(120)
        first, second, third = (
            chr(ord("b") + (index + rng.randint(-9, 9)) // 10) * size
            for size in (1, 2, 3)
        )
        texts.append(f"the {first} {second.upper()}, {values[index]} ({third})")
        for pattern in ((first, second, None), (None, second, third)):
            values_by_pattern[pattern].add(values[index])

    known = {
        value: (1.0, "ip" if value[0] == "1" else "email")
        for value in values
        if value[0] != "r"
    }
    n_seeds, n_steps = len(known), 0
    while True:
        candidates = defaultdict(list)
        for matches, kind in (
            (matches, kind)
            for matches in values_by_pattern.values()
            for kind in ("ip", "email")
        ):
            votes = [known[value] for value in matches if value in known]
            support, conflicts = (
                sum(vote for vote, vote_kind in votes if (vote_kind == kind) == same)
                for same in (True, False)
            )
            confidence = support / (
                support + 2 * conflicts + 0.2 * (len(matches) - len(votes)) + 1
            )
            for value in matches - set(known) if confidence >= 0.6 else ():
                candidates[value].append((confidence, kind))
        if not candidates:
            break
        known, n_steps = (
            known | {value: max(scores) for value, scores in candidates.items()},
            n_steps + 1,
        )
    expected = {
        (f"{kind}_like", value) for value, (_, kind) in list(known.items())[n_seeds:]
    }
    assert (
        n_steps > 3
        and find_pii_values(spark, list(enumerate(texts)), settings=config) == expected
    )


def test_invalid_matches_are_filtered_before_any_shuffle(spark):
    matches = pii._matches(
        table(spark, [(1, "in 12 of 345 cases, " * 5000 + "from 10.0.0.1")]), 6
    )
    assert not re.search(
        "Exchange", matches._jdf.queryExecution().executedPlan().toString()
    )
    assert set(to_multiset(matches, "kind", "value", "advance.end")) == {
        (kind, "10.0.0.1", 100_013) for kind in ("ip", "candidate")
    }


def test_rejects_patterns_with_conflicting_kinds_few_seeds_or_mostly_unknown_values(
    spark,
):
    texts = [f"see also user{number}@example.com" for number in range(10)]
    texts += [f"see also 10.0.0.{number}" for number in range(10)] + [
        "see also ISBN-123456"
    ]
    texts += ["write to me@example.com"] * 50 + ["write to room_101"]
    texts += [f"item no 192.0.2.{number}" for number in range(5)] + [
        f"item no A{number:06}" for number in range(60)
    ]
    assert find_pii_values(spark, list(enumerate(texts))) == set()


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    rows = [(number, f"Badge number EMP-4821{number} was used") for number in range(8)]
    seeds = spark.createDataFrame(
        [(f"EMP-4821{number}", "staff") for number in range(6)],
        "value string, kind string",
    )
    assert find_pii_values(spark, rows, seeds=seeds) == {
        ("staff_like", f"EMP-4821{number}") for number in range(8)
    }


def test_short_seeds_are_detected_but_do_not_propagate_to_other_short_values(spark):
    rows = [(number, f"Room number A{number} is free") for number in range(9)] + [
        (9, "Room number B20417 is free")
    ]
    seeds = spark.createDataFrame(
        [(f"A{number}", "room") for number in range(8)], "value string, kind string"
    )
    expected = {
        ("room_like", value)
        for value in [*(f"A{number}" for number in range(8)), "B20417"]
    }
    assert find_pii_values(spark, rows, seeds=seeds) == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    redacted = {
        "é😀 a@b.c, 10.0.0.1!": "é😀 <EMAIL>, <IP>!",
        "a@1.2.3.4": "<EMAIL>",
        "+1 202 555 0100@x.y é 4111 1111 1111 1111": "<PHONE> é <CARD>",
        f"{random_text(1, 5000)} a@b.c": f"{random_text(1, 5000)} <EMAIL>",
    }
    rows = [
        *edge_case_rows(),
        *enumerate(redacted, 20),
        (20, "é😀 a@b.c, 10.0.0.1!"),
        (None, "a@1.2.3.4"),
    ]
    docs = table(spark, rows).withColumn("n_chars", F.lit(-1))
    expected = table(
        spark, [(doc_id, redacted.get(text, text)) for doc_id, text in rows]
    )
    expected = expected.withColumn(
        "n_chars", F.expr("if(text LIKE '%<%', length(text), -1)")
    )
    assert to_multiset(
        pii.redact(docs, pii.find_pii(docs), {"n_chars": F.length})
    ) == to_multiset(expected)


def test_empty_input_returns_no_spans(spark):
    docs = table(spark, [])
    assert pii.redact(docs, pii.find_pii(docs)).count() == 0
