"""Tests that bucketing, sorting by node and the series directory limit the data scanned by selective queries."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyfleet.operators import charts
from tallyfleet.operators.configs import parse_configs
from tallyfleet.plans.charts import node_cpu_series
from tallyfleet.sources.folders import materialize
from tallyfleet.sources.inputs import read_table
from tallyfleet.sources.stores import synced_instances
from tallyfleet.sources.tables import load
from tallyfleet.streaming.directory import SeriesDirectory
from tallyfleet.streaming.tree import TreeSync, build_relevant_entries_filter
from tests.compare import assert_rows, assert_tables_equal
from tests.made_up import at, make_df, points
from tests.scans import get_scan_metric, new_session_with_conf
from tests.test_agent import config


@pytest.fixture
def session(spark):
    return new_session_with_conf(spark, adaptive_enabled=False, shuffle_partitions=32)


def test_rows_scanned_for_commands_do_not_grow_with_project_size(session, tmp_path):
    rows = [(1, at(0), "upsert", "module", "p", "s00003", "new", ["k"])]
    rows += [(2, at(0), "delete", "module", "p", "s00005", "all")]
    commands_df = make_df(session, "admin_commands", rows)
    rows_scanned = []
    for size in (10_000, 200_000):
        entries_df = session.range(size, numPartitions=1).selectExpr(
            "if(id % 10 = 0, 'service', 'module') AS entity",
            "'p' AS project",
            "printf('s%05d', id div 10) AS service",
            "if(id % 10 = 0, '', string(id % 10)) AS module",
            "if(id % 10 = 0, NULL, array('old')) AS instances",
        )
        job = TreeSync(session, f"{tmp_path}/{size}", materialize(entries_df))
        rows_scanned.append(
            get_scan_metric(
                job.tree.read(only=build_relevant_entries_filter(commands_df))
            )
        )
    assert rows_scanned[0] == rows_scanned[1] <= 1500
    job.process(commands_df, 0)
    assert (
        job.tree.read().count() == 200_000 + 1 - 9 and job.rejected.read().count() == 0
    )


def test_bucket_count_is_preserved_across_compaction_and_sessions(spark, tmp_path):
    path = f"{tmp_path}/it's here"
    for batch_id in range(5):
        writer_session = new_session_with_conf(spark, shuffle_partitions=3 + batch_id)
        table = synced_instances(writer_session, path)
        table.fan_in = 2
        instances_df = writer_session.range(10 * batch_id + 20).selectExpr(
            "string(id) AS instance"
        )
        table.upsert(table.missing(instances_df, batch_id), batch_id)
    assert (table.n_buckets, len(table.commits())) == (3, 2)
    assert_rows(table.read(), [(str(i),) for i in range(60)])


def test_single_node_chart_scans_small_fraction_of_daily_partition(
    spark, session, tmp_path
):
    points_df = spark.range(200_000).select(
        F.col("id").alias("point_id"),
        F.lit("cpu").alias("measurement"),
        F.timestamp_seconds(int(at(0).timestamp()) - F.col("id") % 999).alias(
            "ingest_time"
        ),
        F.concat(F.lit("10.0."), F.col("id") % 500).alias("node_ip"),
        F.lit("idle").alias("instance"),
        F.lit(None).cast("map<string, string>").alias("tags"),
        F.col("id").cast("double").alias("point_value"),
    )
    writer = SeriesDirectory(spark, str(tmp_path))
    reader = SeriesDirectory(session, str(tmp_path))
    for batch_id in range(2):
        writer.process(
            materialize(points_df.filter(F.col("point_id") % 2 == batch_id)), batch_id
        )
    expected_df = charts.build_host_chart(points_df, "cpu", "1h", at(0), "10.0.250")
    for chart_df in (
        reader.chart("cpu", "10.0.250", "1h", at(0)),
        node_cpu_series(session, str(tmp_path), node="10.0.250"),
    ):
        assert get_scan_metric(chart_df) <= 200_000 / 50
        assert_tables_equal(chart_df, expected_df)
    assert get_scan_metric(reader.chart("cpu", "unknown", "1h", at(0)), "numFiles") == 0

    # The node IP is within the min/max range of both files, so only the Bloom filter can skip one of them.
    probe_sql = f"FROM parquet_bloom_probe('{tmp_path}/points/batch_ids=*/*/*/*.parquet', 'node_ip', '10.0.250')"
    assert sorted(
        duckdb.sql(f"SELECT bloom_filter_excludes {probe_sql}").fetchall()
    ) == [(False,), (True,)]


def test_directory_summarizes_series_and_refreshes_listings_only_for_new_series(
    spark, tmp_path
):
    job = SeriesDirectory(spark, str(tmp_path))
    null_ip_point = {"node_ip": None, "tags": {"interface": "lo", "state": "up"}}
    batches = [
        points({}, {"point_value": None}, null_ip_point),
        points({"ingest_time": at(-(10**5)), "node_name": "other"}),
    ]
    for batch_id in (0, 1, 1):
        job.process(make_df(spark, "points", batches[batch_id]), batch_id)
    assert_rows(
        job.result(),
        [
            (
                "cpu",
                "a",
                "idle",
                "",
                "",
                "",
                at(-(10**5)),
                at(0),
                [at(-(10**5)).date(), at(0).date()],
                3,
            ),
            ("cpu", "", "idle", "", "", "lo", at(0), at(0), [at(0).date()], 1),
        ],
    )
    assert (
        job.points.read().count() == 4
        and len(list((tmp_path / "measurement_instances").iterdir())) == 1
    )
