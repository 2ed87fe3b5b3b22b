"""Tests for the physical plan properties that jobs need to scale to a large fleet."""

import pytest
from pyspark.sql import functions as F

from tallyfleet.operators import configs, envelopes, requests, routing, sampling
from tallyfleet.operators.joins import broadcast_if_small
from tallyfleet.plans import charts, health
from tallyfleet.sources.folders import materialize
from tallyfleet.sources.inputs import read_tables
from tallyfleet.sources.lookups import LookupTable
from tallyfleet.sources.stores import save_points
from tests.compare import assert_tables_equal
from tests.made_up import at, make_df, messages, points
from tests.scans import new_session_with_conf
from tests.test_agent import config, cpu_sample, plugin


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_chart_pushes_down_filters_and_prunes_columns(spark, samples, plan_of):
    plan = plan_of(
        charts.node_cpu_series(spark, str(samples / "sf0.001"), node="10.0.0.1")
    )
    assert all(
        fragment in plan
        for fragment in (
            "EqualTo(measurement,cpu)",
            "EqualTo(node_ip,10.0.0.1)",
            "GreaterThan(ingest_time",
        )
    )
    assert not any(fragment in plan for fragment in ("tags", "node_name", "Join"))


def test_ranking_applies_partial_limit_before_shuffle(spark, samples, plan_of):
    assert "10, Partial" in plan_of(
        health.top_cpu_nodes(spark, str(samples / "sf0.001"))
    )


@pytest.mark.parametrize(
    "answer", [requests.answer_host_charts, requests.answer_counter_charts]
)
def test_chart_requests_prune_partitions_and_push_down_time_filters(
    spark, tmp_path, plan_of, answer
):
    rows = [
        {"measurement": name, "ingest_time": at(offset)}
        for name in ("cpu", "application")
        for offset in (0, -(10**6))
    ]
    points_df = save_points(make_df(spark, "points", points(*rows)), str(tmp_path))
    chart_requests = [
        (request_id, at(0), route, "a", "1h", "all")
        for request_id, route in enumerate(["cpu", "application"])
    ]
    responses_df = answer(make_df(spark, "api_requests", chart_requests), points_df)
    plan_lines = plan_of(responses_df).splitlines()
    assert any(
        "PartitionFilters" in line
        and ">= 2025-06-30" in line
        and "<= 2025-06-30" in line
        for line in plan_lines
    )
    assert any(
        "GreaterThanOrEqual(ingest_time" in line
        and "LessThanOrEqual(ingest_time" in line
        for line in plan_lines
    )
    assert responses_df.count() == 1


def test_large_fleet_configs_are_not_broadcast(spark, plan_of):
    config_json = F.lit(config([plugin("cpu")], [plugin("tsdb", "cpu")]))
    agents_df = spark.range(80_000).selectExpr(
        "id AS agent_id", "'h' AS host_name", "'a' AS local_ip"
    )
    configs_df = configs.parse_configs(
        materialize(agents_df.withColumn("config_json", config_json))
    )
    samples_df = make_df(spark, "host_samples", [cpu_sample(0)])
    envelopes_df = make_df(spark, "envelopes", messages("{}")).withColumn(
        "measurement", F.lit("cpu")
    )
    for join_fn, df in [
        (routing.route, envelopes_df),
        (sampling.host_envelopes, samples_df),
        (sampling.device_report, samples_df),
    ]:
        assert "Broadcast" not in plan_of(join_fn(df, configs_df))


def test_broadcast_decision_uses_row_size_not_file_size(spark, plan_of):
    config_json = F.lit(config([plugin("cpu")], [plugin("tsdb" * 500, "cpu")]))
    agents_df = spark.range(4000).selectExpr(
        "id AS agent_id", "'h' AS host_name", "'a' AS local_ip"
    )
    configs_df = configs.parse_configs(agents_df.withColumn("config_json", config_json))
    config_lookup = LookupTable(
        configs_df.select("agent_id", "active_outputs"), "agent_id"
    )
    envelopes_df = make_df(spark, "envelopes", messages("{}")).withColumn(
        "measurement", F.lit("cpu")
    )
    assert "Broadcast" in plan_of(
        spark.range(10**9).toDF("agent_id").join(config_lookup.rows, "agent_id")
    )
    assert "Broadcast" not in plan_of(
        routing.route(envelopes_df, broadcast_if_small(config_lookup.rows))
    )
    assert "SortMergeJoin" in plan_of(
        routing.route(envelopes_df, config_lookup.near(envelopes_df))
    )


def test_envelopes_and_samples_join_small_config_table_without_shuffle(
    spark, awkward, plan_of
):
    raw_configs_df, envelopes_df, samples_df = read_tables(
        spark, str(awkward), "agent_configs", "envelopes", "host_samples"
    )
    config_lookup = LookupTable(configs.parse_configs(raw_configs_df), "agent_id")
    envelopes_df = envelopes.parse_envelopes(envelopes_df).drop("records")
    for join_fn, df in [
        (routing.route, envelopes_df),
        (sampling.host_envelopes, samples_df),
    ]:
        shuffled_df = join_fn(df, config_lookup.rows)
        assert "hashpartitioning" in plan_of(shuffled_df) and not shuffled_df.isEmpty()
        for broadcast_df in (
            broadcast_if_small(config_lookup.rows),
            config_lookup.near(df),
        ):
            assert "hashpartitioning" not in plan_of(join_fn(df, broadcast_df))
            assert_tables_equal(join_fn(df, broadcast_df), shuffled_df)


@pytest.mark.parametrize(
    "threshold, n_rows, fits", [("10m", 0, True), ("1k", 1000, False), ("-1", 0, False)]
)
def test_broadcast_if_small_respects_session_threshold(
    spark, plan_of, threshold, n_rows, fits
):
    df = new_session_with_conf(spark, autoBroadcastJoinThreshold=threshold).range(
        n_rows
    )
    assert (
        "Broadcast"
        in plan_of(
            df.sparkSession.range(10**9)
            .hint("merge")
            .join(broadcast_if_small(df), "id")
        )
    ) == fits
