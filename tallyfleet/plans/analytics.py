"""Fleet-wide approximate aggregations, graph algorithms and ML models."""

from pyspark.sql import DataFrame, SparkSession

from tallyfleet.functions.clock import DatetimeLike
from tallyfleet.operators import correlation, models, sketches, topology
from tallyfleet.operators.counters import parse_datagrams
from tallyfleet.plans import AS_OF
from tallyfleet.sources.inputs import read_table, read_tables

TRAIN_BEFORE = "2025-06-30T11:00:00Z"


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measurement's distinct series count per day and per trailing week."""
    return sketches.estimate_series_cardinality(read_table(spark, data_dir, "points"))


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet-wide daily median and tail percentiles of each host field and counter."""
    return sketches.estimate_daily_percentiles(read_table(spark, data_dir, "points"))


def approx_heavy_counter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hour's heavy-hitter counter keys by datagram count."""
    return sketches.find_heavy_hitters(
        parse_datagrams(read_table(spark, data_dir, "datagrams"))
    )


def deployment_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nodes into deployments, the connected components of nodes linked by shared instances."""
    return topology.find_deployments(read_table(spark, data_dir, "instance_mapping"))


def outage_spread_hops(
    spark: SparkSession, data_dir: str, now: DatetimeLike = AS_OF
) -> DataFrame:
    """Count each node's shared-instance hops from the nearest newly offline node, to show where load may shift."""
    return topology.compute_outage_spread(
        *read_tables(spark, data_dir, "instance_mapping", "points"), now
    )


def node_workload_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = models.WORKLOAD_CLUSTERS
) -> DataFrame:
    """Cluster hosts into workload types by CPU and memory usage."""
    return models.cluster_workloads(read_table(spark, data_dir, "points"), num_clusters)


def counter_anomaly_scores(
    spark: SparkSession, data_dir: str, now: DatetimeLike = AS_OF
) -> DataFrame:
    """Score the last hour's counter points against the baseline for their node and instance."""
    return models.compute_anomaly_scores(read_table(spark, data_dir, "points"), now)


def counter_load_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and regression slope of each host's CPU load against each of its counters."""
    return correlation.compute_load_correlations(read_table(spark, data_dir, "points"))


def cpu_load_forecast(
    spark: SparkSession, data_dir: str, train_before: DatetimeLike = TRAIN_BEFORE
) -> DataFrame:
    """Forecast each host's CPU load one minute ahead, using a single fleet-wide model trained on earlier data."""
    return models.forecast_load(read_table(spark, data_dir, "points"), train_before)


def suggest_instance_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a module for each unassigned catalog counter, based on the names and nodes of assigned counters."""
    return models.suggest_modules(
        *read_tables(
            spark, data_dir, "instance_catalog", "instance_mapping", "view_entries"
        )
    )
