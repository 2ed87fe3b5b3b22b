"""Tests for sketch error bounds and model accuracy on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfleet.functions.clock import as_utc
from tallyfleet.operators import models, sketches
from tallyfleet.operators.tree import holdings
from tallyfleet.plans import analytics, analytics_sql
from tallyfleet.sources.inputs import read_table, read_tables
from tests.compare import (
    assert_rows,
    assert_tables_equal,
    records,
    run_sql,
    to_sorted_tuples,
)
from tests.made_up import at, make_df, points


def test_series_cardinality(spark, data_dir):
    estimates = to_sorted_tuples(
        analytics.approx_series_cardinality(spark, str(data_dir))
    )
    exact = to_sorted_tuples(run_sql(analytics_sql.EXACT_SERIES_CARDINALITY, data_dir))
    for estimated_row, exact_row in zip(estimates, exact, strict=True):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_daily_percentiles(spark, data_dir):
    estimates = to_sorted_tuples(
        analytics.approx_metric_percentiles(spark, str(data_dir))
    )
    exact = {
        row[:3]: row[3]
        for row in to_sorted_tuples(
            run_sql(analytics_sql.SORTED_DAILY_VALUES, data_dir)
        )
    }
    assert len(estimates) == len(exact)
    for row in estimates:
        values, (count, *stats) = exact[row[:3]], row[3:]
        assert (count, stats[-1]) == (len(values), values[-1]) and stats == sorted(
            stats
        )
        for quantile, value in zip((0.5, 0.95, 0.99), stats):
            assert value in values
            assert bisect_left(values, value) <= (quantile + 0.005) * count + 1
            assert bisect_right(values, value) >= (quantile - 0.005) * count - 1


def test_heavy_hitters(spark, data_dir):
    reported = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(
            analytics.approx_heavy_counter_keys(spark, str(data_dir))
        )
    }
    for hour, key, count, total in to_sorted_tuples(
        run_sql(analytics_sql.HOURLY_KEY_COUNTS, data_dir)
    ):
        if (hour, key) in reported:
            assert count >= 0.008 * total
            assert reported.pop((hour, key)) == (
                pytest.approx(count, abs=0.002 * total),
                total,
            )
        else:
            assert count < 0.01 * total
    assert not reported


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    num_rows = 300_000
    df = spark.range(num_rows).selectExpr(
        "id",
        "timestamp_seconds(0) AS ingest_time",
        "'m' AS measurement",
        "'i' AS instance",
    )
    series_df = df.selectExpr(
        "*", "string(id div 2) AS node_ip", "'' AS node_name", "map('k', 'v') AS tags"
    )
    (cardinality,) = records(sketches.estimate_series_cardinality(series_df))
    assert [cardinality["day_series"], cardinality["week_series"]] == pytest.approx(
        [num_rows / 2] * 2, rel=0.05
    )

    (percentiles,) = records(
        sketches.estimate_daily_percentiles(
            df.withColumn("point_value", F.expr(f"double(id * 7919 % {num_rows})"))
        )
    )
    assert [
        percentiles[name] / num_rows for name in ("p50", "p95", "p99")
    ] == pytest.approx([0.5, 0.95, 0.99], abs=0.005)

    key_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 127 = 0 THEN 'light' ELSE string(id) END AS counter_key"
    (heavy_hitter,) = records(
        sketches.find_heavy_hitters(
            df.selectExpr(key_expr, "ingest_time AS received_at", "'ok' AS status")
        )
    )
    assert heavy_hitter["counter_key"] == "heavy" and heavy_hitter[
        "estimated_count"
    ] == pytest.approx(num_rows / 100, abs=0.002 * num_rows)


def squared_distances(features, centroids):
    return ((features[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def kmeans_cost(features, seed):
    """Return the within-cluster sum of squares for one reference k-means++ run with k=5."""
    rng = np.random.default_rng(seed)
    centroids = [rng.choice(features)]
    while len(centroids) < 5:
        weights = squared_distances(features, centroids).min(axis=1)
        centroids.append(rng.choice(features, p=weights / weights.sum()))
    for _ in range(100):
        labels = squared_distances(features, centroids).argmin(axis=1)
        centroids = [features[labels == label].mean(axis=0) for label in set(labels)]
    return squared_distances(features, centroids).min(axis=1).sum()


def assert_well_clustered(rows):
    features, labels = np.array([row[2:6] for row in rows]), np.array(
        [row[6] for row in rows]
    )
    features = features[:, np.ptp(features, axis=0) > 0]
    features /= features.std(axis=0)
    assert set(labels) == set(range(5))
    distances = squared_distances(
        features, [features[labels == label].mean(axis=0) for label in range(5)]
    )
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= 1.25 * min(kmeans_cost(features, seed) for seed in range(10)) + 1e-12
    )


def make_workloads_df(spark, profiles):
    fields = [
        ("cpu", "user"),
        ("cpu", "kernel"),
        ("cpu", "iowait"),
        ("memory", "used"),
        ("memory", "total"),
    ]
    rows = [
        {
            "node_name": f"h{host}",
            "measurement": measurement,
            "instance": instance,
            "point_value": value,
        }
        for host, profile in enumerate(profiles)
        for (measurement, instance), value in zip(fields, profile)
    ]
    return make_df(spark, "points", points(*rows))


def test_clustering_on_sample_fleet(spark, samples):
    clusters_df = analytics.node_workload_clusters(spark, str(samples / "sf0.1"))
    assert_tables_equal(
        clusters_df.drop("cluster_no"),
        run_sql(analytics_sql.HOST_WORKLOADS, samples / "sf0.1"),
    )
    assert_well_clustered(to_sorted_tuples(clusters_df))


def test_clustering_random_data_is_independent_of_partitioning(spark):
    rng = Random(1)
    workloads_df = make_workloads_df(
        spark,
        [
            (rng.random(), rng.expovariate(1), 0.1, rng.random(), 1.0)
            for _ in range(400)
        ],
    )
    clusters = to_sorted_tuples(models.cluster_workloads(workloads_df))
    assert_well_clustered(clusters)
    assert_rows(models.cluster_workloads(workloads_df.repartition(5)), clusters)


def test_fewer_than_five_distinct_workloads_get_one_cluster_each(spark):
    workloads_df = make_workloads_df(
        spark,
        [
            (1.0,) * 5,
            (1.0,) * 5,
            (2.0,) * 5,
            (1.0, 1.0, 1.0, 1.0, 0.0),
            (1.0, None, 1.0, 1.0, 1.0),
        ],
    )
    assert_rows(
        models.cluster_workloads(workloads_df).select("node_name", "cluster_no"),
        [("h0", 0), ("h1", 0), ("h2", 1)],
    )
    assert models.cluster_workloads(workloads_df.limit(0)).isEmpty()


def test_forecast_covers_exactly_the_held_out_examples(spark, data_dir):
    forecast_df = analytics.cpu_load_forecast(spark, str(data_dir))
    cutoff = as_utc(analytics.TRAIN_BEFORE)
    examples = to_sorted_tuples(run_sql(analytics_sql.LOAD_EXAMPLES, data_dir))
    assert_rows(
        forecast_df.drop("predicted_busy"),
        [example for example in examples if example[2] >= cutoff],
    )
    assert all(0 <= row["predicted_busy"] <= 100 for row in records(forecast_df))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_previous_minute_and_mean_baselines(spark, samples, size):
    actual, previous, predicted = np.array(
        [
            row[3:]
            for row in to_sorted_tuples(
                analytics.cpu_load_forecast(spark, str(samples / size))
            )
        ]
    ).T
    examples = to_sorted_tuples(run_sql(analytics_sql.LOAD_EXAMPLES, samples / size))
    train_mean = np.mean(
        [
            example[3]
            for example in examples
            if example[2] < as_utc(analytics.TRAIN_BEFORE)
        ]
    )
    model_rmse, *baseline_rmses = (
        np.sqrt(np.mean((actual - estimate) ** 2))
        for estimate in (predicted, previous, train_mean)
    )
    assert model_rmse < min(baseline_rmses)


def test_forecast_learns_per_host_mean_reversion(spark):
    rng = Random(2)
    rows = [
        {
            "node_name": f"h{host}",
            "sample_time": at(-60 * minute),
            "point_value": 20.0 + 6 * host + rng.gauss(0, 4),
        }
        for host in range(10)
        for minute in range(130)
    ]
    invalid_overrides = [
        {"point_value": 101.0},
        {"point_value": None},
        {"sample_time": None},
        {"node_name": ""},
        {"node_ip": None},
    ]
    points_df = make_df(
        spark,
        "points",
        points(
            *rows,
            *[
                {**row, **override}
                for row in rows[:5]
                for override in invalid_overrides
            ],
        ),
    )
    actual, previous, predicted = np.array(
        [
            row[3:]
            for row in to_sorted_tuples(models.forecast_load(points_df, at(-3600)))
        ]
    ).T
    assert len(actual) == 600
    assert np.std(actual - predicted) < 0.8 * np.std(actual - previous)
    untrained_df = models.forecast_load(points_df, at(-86400))
    assert (
        untrained_df.count()
        == untrained_df.filter("predicted_busy = previous_busy").count()
        == 1290
    )


def test_forecast_does_not_leak_future_data(spark, samples):
    original_df = read_table(spark, str(samples / "sf0.01"), "points")
    cutoff = as_utc("2025-06-30T12:00:00")
    altered_df = original_df.withColumn(
        "point_value",
        F.when(F.col("sample_time") < cutoff, F.col("point_value")).otherwise(
            F.col("point_value") / 2
        ),
    )
    original_forecast_df, altered_forecast_df = (
        models.forecast_load(df, analytics.TRAIN_BEFORE)
        .filter(F.col("minute_start") <= cutoff)
        .drop("actual_busy")
        for df in (original_df, altered_df)
    )
    assert not original_forecast_df.filter(F.col("minute_start") == cutoff).isEmpty()
    assert_tables_equal(original_forecast_df, altered_forecast_df)


def test_suggestions_match_by_name_then_node_and_cover_all_unowned_counters(spark):
    entries = [
        ("module", "p", "s", "shop", ["shop.ok", "shop.failed", "shop.slow"]),
        ("module", "p", "s", "mail", ["mail.ok", "smtp"]),
    ]
    mapping_rows = [
        (f"{name}@m1", name, "m1") for name in ("mail.ok", "smtp", "bounces")
    ]
    suggestions_df = models.suggest_modules(
        make_df(
            spark,
            "instance_catalog",
            [("shop.ok",), ("Shop@edge.ok",), ("bounces",), ("...",)],
        ),
        make_df(spark, "instance_mapping", mapping_rows),
        make_df(spark, "view_entries", entries),
    )
    assert_rows(
        suggestions_df.select("instance", "module"),
        [("Shop@edge.ok", "shop"), ("bounces", "mail"), ("...", "shop")],
    )


def test_suggestions_beat_largest_module_baseline_on_held_out_instances(spark, samples):
    entries_df, mapping_df = read_tables(
        spark, str(samples / "sf0.1"), "view_entries", "instance_mapping"
    )
    owners = defaultdict(set)
    for *module, instance in to_sorted_tuples(holdings(entries_df)):
        owners[instance].add(tuple(module))
    held_out = Random(1).sample(sorted(owners), len(owners) // 5)
    train_df = entries_df.withColumn(
        "instances", F.array_except("instances", F.lit(held_out))
    )
    suggestions = to_sorted_tuples(
        models.suggest_modules(
            make_df(spark, "instance_catalog", [(name,) for name in held_out]),
            mapping_df,
            train_df,
        )
    )
    ((largest_module, _),) = Counter(
        module for name in owners if name not in held_out for module in owners[name]
    ).most_common(1)
    num_correct = sum(row[1:4] in owners[row[0]] for row in suggestions)
    assert len(suggestions) == len(held_out)
    assert num_correct > 0.4 * len(held_out)
    assert num_correct > 2 * sum(largest_module in owners[name] for name in held_out)
