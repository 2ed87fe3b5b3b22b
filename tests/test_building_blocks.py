"""Tests comparing the skew-resistant operators with brute-force reference implementations."""

import statistics
from collections import Counter, defaultdict
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyfleet.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
)
from tallyfleet.operators import ordered, quantiles, reach, spans
from tallyfleet.operators.joins import (
    get_salt_count,
    prefiltered,
    salted_join,
    spread_join,
)
from tallyfleet.operators.reach import aggregate_reachable_nodes
from tests.compare import assert_rows, assert_tables_equal
from tests.made_up import at, make_df


@pytest.fixture
def at_scale(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic query plans for large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def lines():
    """Return ordered values for a hot key, a sparse key, an all-null key and a single-row key."""
    rng = Random(1)
    return {
        "busy": [rng.choice([1, 1, 1, 2, None]) for _ in range(200)],
        "sparse": [3 if position in (12, 70) else None for position in range(100)],
        "blank": [None] * 15,
        "lone": [4],
    }


def make_timeline_df(spark, values_by_key):
    rows = [
        (key, position, position // 7, value)
        for key, values in values_by_key.items()
        for position, value in enumerate(values)
    ]
    return make_df(
        spark, f"key STRING, place INT, {ordered.SLICE_COLUMN} INT, value BIGINT", rows
    )


def test_nearest_non_null_values_and_running_totals(spark, lines):
    window = ordered.SlicedWindow(["key"], ["place"])
    value_col = F.col("value")
    df = window.following(
        window.previous(make_timeline_df(spark, lines), before=value_col),
        after=value_col,
    )
    df = window.running_total(df.fillna(0, "value"), "value", "total")
    expected = [
        (
            key,
            position,
            next(filter(None, values[:position][::-1]), None),
            next(filter(None, values[position + 1 :]), None),
            total,
        )
        for key, values in lines.items()
        for position, total in enumerate(accumulate(value or 0 for value in values))
    ]
    assert_rows(df.select("key", "place", "before", "after", "total"), expected)


def test_runs_are_numbered_across_slices(spark, lines):
    partial_runs = ordered.SlicedWindow(["key"], ["place"]).runs(
        make_timeline_df(spark, lines),
        F.struct("value"),
        lambda previous, current: ~previous.eqNullSafe(current),
        size=F.count("*"),
    )
    expected = [
        (key, run_no, len(list(run)))
        for key in lines
        for run_no, (_, run) in enumerate(groupby(lines[key]), 1)
    ]
    assert_rows(partial_runs.groupBy("key", "run_no").sum("size"), expected)


def test_global_row_number_and_running_max(at_scale):
    values = Random(2).sample(range(-(2**62), 2**62 - 1), 300)
    df = make_df(
        at_scale,
        "place INT, value BIGINT",
        Random(3).sample(list(enumerate(values)), 300),
    )
    assert_rows(
        ordered.with_global_row_number(df, ["place"]).drop("value"),
        [(position, position, 300) for position in range(300)],
    )
    running_max_df = ordered.with_running_max(df, ["place"], F.col("value"), "highest")
    assert_rows(running_max_df.drop("value"), enumerate(accumulate(values, max)))


def test_medians_are_exact_when_a_group_spans_many_slices(at_scale):
    rng = Random(4)
    groups = {
        size: [round(rng.gauss(0, 30)) / 2 for _ in range(size)]
        for size in (1, 2, 3, 10, 501, 2000)
    }
    weighted_rows = [
        (size, value, weight)
        for size in groups
        for value, weight in Counter(groups[size]).items()
    ]
    sliced_df = ordered.slice_by_range(
        make_df(at_scale, "key INT, value DOUBLE, weight BIGINT", weighted_rows),
        ["key", "value"],
    )
    assert (
        sliced_df.filter("key = 2000").select(ordered.SLICE_COLUMN).distinct().count()
        > 2
    )
    assert_rows(
        quantiles.compute_medians(sliced_df, ["key"], "value"),
        [(n, n, statistics.median(groups[n])) for n in groups],
    )


def test_as_of_join_matches_latest_event_at_or_before_probe_time(spark):
    events = make_df(
        spark,
        "key INT, at TIMESTAMP, event INT",
        [(1, at(0), 5), (1, at(0), 6), (1, at(9000), 2)],
    )
    probes = [
        (1, at(-1), None),
        (1, at(0), 6),
        (1, at(8999), 6),
        (1, at(99000), 2),
        (2, at(0), None),
    ]
    assert_rows(
        ordered.as_of_join(
            make_df(spark, "key INT, at TIMESTAMP", probes), events, ["key"], "at"
        ),
        probes,
    )


def test_aggregate_spans_counts_each_point_in_range_once(spark):
    rng, origin_us = Random(5), epoch_micros(at(-450))

    def sample_timestamp():
        return (
            origin_us
            + rng.choice([0, 1, 59, 60, 61, 300, 86400, 200_000]) * MICROS_PER_SECOND
            + rng.choice([-1, 0, 1, 500])
        )

    points = [
        (rng.randrange(2), sample_timestamp(), float(rng.randrange(100)))
        for _ in range(400)
    ]
    query_spans = [
        (
            span_id,
            rng.randrange(3),
            sample_timestamp(),
            sample_timestamp(),
            rng.choice([60, 300]),
        )
        for span_id in range(300)
    ]
    query_spans.append((300, 0, -(2**61), 2**61, 300))
    values_by_bucket = defaultdict(list)
    for span_id, key, start_us, end_us, bucket_seconds in query_spans:
        for point_key, point_us, value in points:
            if point_key == key and start_us <= point_us < end_us:
                values_by_bucket[
                    span_id,
                    key,
                    from_epoch_micros(
                        point_us - point_us % (bucket_seconds * MICROS_PER_SECOND)
                    ),
                ].append(value)
    totals = spans.aggregate_spans(
        make_df(spark, "key INT, ingest_time TIMESTAMP, point_value DOUBLE", points),
        make_df(
            spark,
            "number INT, key INT, first_us BIGINT, end_us BIGINT, bucket_seconds INT",
            query_spans,
        ),
        scope=["key"],
        series=[],
    )
    assert_rows(
        totals,
        [
            (*bucket, len(values), sum(values), max(values))
            for bucket, values in values_by_bucket.items()
        ],
    )


def test_point_in_time_join_matches_containing_intervals_of_any_length(spark):
    timestamps = [at(sign * 7**power / 10) for power in range(13) for sign in (-1, 1)]
    bounds = [
        (start, end) for start in [None, *timestamps] for end in [None, *timestamps]
    ]
    intervals = [(1, interval_id, *pair) for interval_id, pair in enumerate(bounds)]
    joined_df = spans.point_in_time_join(
        make_df(
            spark, "key INT, at TIMESTAMP", [(1, timestamp) for timestamp in timestamps]
        ),
        make_df(
            spark,
            "key INT, number INT, valid_from TIMESTAMP, valid_to TIMESTAMP",
            intervals,
        ),
        ["key"],
        "at",
    )
    expected = [
        (timestamp, interval_id)
        for timestamp in timestamps
        for _, interval_id, start, end in intervals
        if (start is None or start <= timestamp) and (end is None or timestamp < end)
    ]
    assert_rows(joined_df.select("at", "number"), expected)


@pytest.mark.parametrize(
    "hub_degree", [0, 5, 1000], ids=["only hubs", "a few hubs", "no hub"]
)
def test_each_reachable_node_is_counted_once(spark, hub_degree):
    rng = Random(6)

    def sample_instance():
        return f"i{rng.choice([0, 1, rng.randrange(90), rng.randrange(90)])}"

    owner_instances = sorted(
        {(rng.randrange(120), sample_instance()) for _ in range(500)}
    )
    instance_nodes = sorted(
        {
            (sample_instance(), f"n{rng.randrange(150)}", rng.randrange(2))
            for _ in range(600)
        }
    )
    node_values = {f"n{i}": float(i) for i in range(0, 150, 3)}
    reachable_nodes = defaultdict(set)
    for owner, owned_instance in owner_instances:
        for linked_instance, node, day in instance_nodes:
            if linked_instance == owned_instance:
                reachable_nodes[owner, day].add(node)
    summary = aggregate_reachable_nodes(
        make_df(spark, "owner INT, instance STRING", owner_instances),
        make_df(spark, "instance STRING, node_ip STRING, day INT", instance_nodes),
        ["owner"],
        make_df(spark, "node_ip STRING, value DOUBLE", list(node_values.items())),
        by=["day"],
        hub_degree=hub_degree,
    )
    values_by_group = {
        group: [node_values[node] for node in nodes if node in node_values]
        for group, nodes in reachable_nodes.items()
    }
    expected = [
        (
            *group,
            len(reachable_nodes[group]),
            len(values),
            sum(values) if values else None,
            max(values, default=None),
        )
        for group, values in values_by_group.items()
    ]
    assert_rows(summary, expected)


def test_many_hubs_do_not_materialize_owner_node_pairs(spark, monkeypatch):
    owner_instances = spark.range(200 * 40).selectExpr(
        "id AS owner", "explode(array(id % 200, (id + 1) % 200)) AS instance"
    )
    instance_nodes = spark.range(200 * 50).selectExpr(
        "id AS node_ip", "explode(array(id % 200, (id + 1) % 200)) AS instance"
    )
    materialized_dfs = []
    original_materialize = reach.materialize
    monkeypatch.setattr(
        reach,
        "materialize",
        lambda df: materialized_dfs.append(result_df := original_materialize(df))
        or result_df,
    )
    summary = aggregate_reachable_nodes(owner_instances, instance_nodes, ["owner"])
    assert_rows(summary.groupBy("node_count").count(), [(3 * 50, 200 * 40)])
    assert sum(df.count() for df in materialized_dfs) < 2 * (
        owner_instances.count() + instance_nodes.count()
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = prefiltered(spark.range(200_000), spark.range(100_000), ["id"])
    assert (
        filtered_df.filter("id < 100000").count() == 100_000
        and filtered_df.count() < 102_000
    )


@pytest.mark.parametrize("join", [salted_join, spread_join])
def test_hot_key_salting_scales_with_shuffle_partitions_and_matches_plain_join(
    at_scale, join
):
    large_session = at_scale.newSession()
    for name, value in {
        "shuffle.partitions": 64,
        "adaptive.coalescePartitions.enabled": False,
    }.items():
        large_session.conf.set(f"spark.sql.{name}", value)
    skewed_df = large_session.range(3000).selectExpr(
        "id", "if(id < 2900, 0, nullif(id, 2999)) AS key"
    )
    lookup_df = skewed_df.filter("key < 2950").groupBy("key").count()
    joined_df = join(skewed_df, lookup_df, ["key"], by=["id"], how="left")
    assert_tables_equal(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (get_salt_count(at_scale.range(1)), get_salt_count(skewed_df)) == (3, 8)
    assert (
        joined_df.filter("key % 3000 = 0")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        >= 6
    )
