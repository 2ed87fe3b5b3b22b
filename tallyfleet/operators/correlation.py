"""Correlation between application counters and host CPU load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.clock import MINUTE, bucket_start
from tallyfleet.functions.text import all_non_empty, present
from tallyfleet.measurements import APPLICATION, HOST_KEY
from tallyfleet.operators.joins import salted_join
from tallyfleet.operators.points import (
    filter_chartable,
    filter_cpu_idle,
    filter_by_measurement,
)

MIN_MINUTES = 10
MIN_DEVIATION = 1e-6


def compute_load_correlations(points: DataFrame) -> DataFrame:
    """Compute the correlation and regression slope of CPU busy percentage on counter amount, per host and counter.

    Both cover every minute in which the host has a load sample, treating missing counter values as zero. The zero
    rows are never generated: moments over a counter's active minutes are extended to all minutes in closed form.
    """
    minute_key = [*HOST_KEY, "minute"]
    loads = (
        _deduplicate_samples(filter_cpu_idle(points))
        .groupBy(*minute_key)
        .agg(F.avg(100 - F.col("value")).alias("busy"))
    )
    host_stats = loads.groupBy(*HOST_KEY).agg(
        F.count("*").alias("minute_count"),
        F.avg("busy").alias("host_busy"),
        F.var_pop("busy").alias("busy_variance"),
    )
    counters = _deduplicate_samples(
        filter_chartable(filter_by_measurement(points, APPLICATION.name))
    )
    counter_stats = (
        counters.groupBy(*minute_key, "instance")
        .agg(F.sum("value").alias("amount"))
        .join(loads, minute_key)
        .groupBy(*HOST_KEY, "instance")
        .agg(
            F.count("*").alias("active_minutes"),
            F.avg("amount").alias("mean_amount"),
            F.avg("busy").alias("mean_busy"),
            F.var_pop("amount").alias("variance"),
            F.covar_pop("amount", "busy").alias("covariance"),
        )
    )
    active_ratio = F.col("active_minutes") / F.col("minute_count")
    mean_amount = F.col("mean_amount")
    busy_delta = F.when(
        active_ratio < 1, F.col("mean_busy") - F.col("host_busy")
    ).otherwise(0)
    variance = active_ratio * (
        F.col("variance") + (1 - active_ratio) * mean_amount * mean_amount
    )
    covariance = active_ratio * (F.col("covariance") + mean_amount * busy_delta)
    both_vary = F.sqrt(F.least(variance, "busy_variance")) >= MIN_DEVIATION
    return salted_join(
        counter_stats,
        host_stats.filter(F.col("minute_count") >= MIN_MINUTES),
        HOST_KEY,
        by=["instance"],
    ).select(
        *HOST_KEY,
        "instance",
        "minute_count",
        F.when(both_vary, covariance / F.sqrt(variance * F.col("busy_variance"))).alias(
            "correlation"
        ),
        F.when(both_vary, covariance / variance).alias("busy_per_unit"),
    )


def _deduplicate_samples(points: DataFrame) -> DataFrame:
    """Return each sample's last written `value` and its `minute`, skipping points with no host name or sample time."""
    return (
        points.filter(all_non_empty("node_name") & present("sample_time"))
        .groupBy(*HOST_KEY, "instance", "sample_time")
        .agg(F.max_by("point_value", "point_id").alias("value"))
        .withColumn("minute", bucket_start("sample_time", MINUTE))
    )
