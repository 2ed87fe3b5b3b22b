"""Parsing and summing counter datagrams. The malformed payloads are made up for the test."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from tallyfleet.measurements import HOST_KEY
from tallyfleet.operators import counters
from tallyfleet.plans.agent import parse_counter_datagrams
from tallyfleet.sources.tables import load
from tests.compare import assert_rows, records
from tests.made_up import add_file, at, make_df

PAYLOADS = [
    ("a|5", "ok", "a", 5),
    ("a|+5", "ok", "a", 5),
    ("a |-3", "ok", "a ", -3),
    ("|" + "0" * 30 + "7", "ok", "", 7),
    (f"a|{-(2**63)}", "ok", "a", -(2**63)),
    ("é" * 2047 + "|1", "ok", "é" * 2047, 1),
    ("é" * 2047 + "|10", "too_long", None, None),
    (None, "missing", None, None),
    *[
        (payload, "bad_shape", None, None)
        for payload in ("", "a", "5", "a|b|5", "||", "a||5")
    ],
    *[
        (f"a|{number}", "bad_number", None, None)
        for number in ("", " 5", "5\n", "1.5", "1e3", "٣", "+-1", "-")
    ],
    (f"a|{2**63}", "out_of_range", None, None),
]


def datagrams(*timed_payloads):
    return [
        (1, "a", "h", "udp", at(seconds), payload)
        for seconds, payload in timed_payloads
    ]


def test_payloads_are_strictly_validated_and_split_into_accepted_and_rejected(
    spark, tmp_path
):
    add_file(tmp_path, "datagrams", datagrams(*[(0, case[0]) for case in PAYLOADS]))
    parsed_df = parse_counter_datagrams(spark, str(tmp_path), f"{tmp_path}/out")
    assert_rows(parsed_df.drop("agent_id", "received_at"), PAYLOADS)
    assert load(spark, f"{tmp_path}/out/accepted").count() == 6
    assert (
        load(spark, f"{tmp_path}/out/rejected").filter("status != 'ok'").count()
        == len(PAYLOADS) - 6
    )


def test_encoded_increment_round_trips_unless_too_long(spark):
    increments = make_df(
        spark, "key STRING, sent BIGINT", [("hits", -4), ("k" * 4095, 1)]
    )
    encoded_df = increments.select(
        counters.encode_counter_payload(F.col("key"), F.col("sent")).alias("payload")
    )
    assert_rows(
        counters.parse_datagrams(encoded_df),
        [("hits|-4", "ok", "hits", -4), (None, "missing", None, None)],
    )


def test_sums_do_not_overflow_or_carry_across_windows(spark):
    max_long = 2**63 - 1
    rows = datagrams(
        (0, f"a|{max_long}"),
        (0, f"a|{max_long}"),
        (9.999999, "a|1"),
        (10, "a|2"),
        (30, "b|3"),
    )
    sums = counters.aggregate_flush_windows(
        counters.parse_datagrams(make_df(spark, "datagrams", rows)), []
    )
    assert_rows(
        sums,
        [
            ("a", at(10), Decimal(2 * max_long + 1), 3),
            ("a", at(20), Decimal(2), 1),
            ("b", at(40), Decimal(3), 1),
        ],
    )


def test_flush_emits_one_envelope_with_one_record_per_key(spark):
    parsed_df = counters.parse_datagrams(
        make_df(spark, "datagrams", datagrams((1, "b|2"), (2, "a|1"), (3, "b|-5")))
    )
    (envelope,) = records(
        counters.build_application_envelopes(
            counters.aggregate_flush_windows(parsed_df, HOST_KEY), HOST_KEY
        )
    )
    metadata = {
        "time": "2025-06-30 12:07:40",
        "tag": {"node_ip": "a", "node_name": "h"},
    }
    expected_records = [
        {**metadata, "field": {"a": 1}},
        {**metadata, "field": {"b": -3}},
    ]
    assert json.loads(envelope["body"]) == {
        "name": "application",
        "version": 1,
        "data": expected_records,
    }
