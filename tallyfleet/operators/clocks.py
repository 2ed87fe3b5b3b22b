"""Ingestion lag and clock skew between a point's sample_time (host clock) and ingest_time (store clock)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    floor_to_multiple,
    micros_between,
)
from tallyfleet.functions.text import all_non_empty, null_to_empty, present
from tallyfleet.measurements import APPLICATION, HOST_KEY
from tallyfleet.operators.ordered import with_slice_key
from tallyfleet.operators.points import filter_by_measurement
from tallyfleet.operators.quantiles import compute_order_statistics

# A point is late, or ahead, when its sample and ingest times differ by more than this.
TOLERANCE_SECONDS = 60

# Lags are whole microseconds, so a slice of this width has at most this many distinct values to sort.
_LAG_SLICE_WIDTH = 100_000


def lag() -> Column:
    """Return the microseconds from sample_time to ingest_time; negative if the host's clock is ahead."""
    return micros_between("sample_time", "ingest_time")


def classify_timeliness() -> Column:
    """Classify a point as late, ahead or timely."""
    tolerance_us = TOLERANCE_SECONDS * MICROS_PER_SECOND
    return (
        F.when(lag() > tolerance_us, "late")
        .when(lag() < -tolerance_us, "ahead")
        .otherwise("timely")
    )


def build_lag_report(points: DataFrame) -> DataFrame:
    """Return each host's late and early point counts, and its exact median, 99th percentile and maximum lag."""
    lag_counts = (
        points.filter(all_non_empty("node_ip") & present("sample_time"))
        .groupBy(
            "node_ip", null_to_empty("node_name").alias("node_name"), lag().alias("lag")
        )
        .agg(F.count("*").alias("weight"))
    )
    histogram = with_slice_key(
        lag_counts, floor_to_multiple(F.col("lag"), _LAG_SLICE_WIDTH)
    )
    host_stats = histogram.groupBy(*HOST_KEY).agg(
        F.expr(
            f"sum(if(lag > {TOLERANCE_SECONDS * MICROS_PER_SECOND}, weight, 0))"
        ).alias("late_count"),
        F.expr("sum(if(lag < 0, weight, 0))").alias("ahead_count"),
        F.max("lag").alias("max_lag_us"),
    )
    quantiles = compute_order_statistics(
        histogram,
        HOST_KEY,
        "lag",
        median_lag_us=lambda n: F.shiftright(n + 1, 1),
        p99_lag_us=lambda n: n - F.call_function("div", n, F.lit(100)),
    )
    return host_stats.join(quantiles, list(HOST_KEY)).selectExpr(
        *HOST_KEY,
        "total AS point_count",
        "late_count",
        "ahead_count",
        "median_lag_us",
        "p99_lag_us",
        "max_lag_us",
    )


def compare_clocks(points: DataFrame, bucket_seconds: int = 5 * MINUTE) -> DataFrame:
    """Compare fleet-wide counter sums bucketed by sample time and by ingest time.

    `moved_count` is the number of points sampled in a bucket but ingested in a different one.
    """
    unpivot_expr = """
        stack(2, by_sample, point_value, 0D, by_sample != by_ingest, by_ingest, 0D, point_value, false)
        AS (bucket_start, sampled, written, moved)
    """
    return (
        filter_by_measurement(points, APPLICATION.name)
        .filter(present("instance", "sample_time", "point_value"))
        .withColumns(
            {
                "by_sample": bucket_start("sample_time", bucket_seconds),
                "by_ingest": bucket_start("ingest_time", bucket_seconds),
            }
        )
        .selectExpr("instance", unpivot_expr)
        .groupBy("instance", "bucket_start")
        .agg(
            F.sum("sampled").alias("sample_sum"),
            F.sum("written").alias("ingest_sum"),
            F.count_if("moved").alias("moved_count"),
        )
    )
