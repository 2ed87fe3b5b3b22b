"""Common filters and partial aggregates for jobs on the points table."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.clock import (
    DatetimeLike,
    as_utc,
    subtract_seconds,
    epoch_micros,
    from_epoch_micros,
    timestamp_literal,
)
from tallyfleet.functions.text import all_of, all_non_empty, null_to_empty, present
from tallyfleet.measurements import DEVICE_TAGS, MEASUREMENTS, charts_with_aggregate

SERIES_KEYS = ("measurement", "node_ip", "instance", *DEVICE_TAGS)
WRITE_ORDER = ("ingest_time", "point_id")

# A time bound outside these years is treated as unbounded.
_VALID_MICROS_RANGE = range(epoch_micros("1900-01-01"), epoch_micros("9000-01-01"))


def filter_by_measurement(points: DataFrame, *names: str) -> DataFrame:
    """Return points for the given measurements."""
    return points.filter(F.col("measurement").isin(*names))


def filter_chartable(points: DataFrame) -> DataFrame:
    """Return points that have a node, an instance and a value."""
    return points.filter(all_non_empty("node_ip", "instance") & present("point_value"))


def filter_heartbeats(points: DataFrame) -> DataFrame:
    """Return heartbeats with a non-empty `node_ip`."""
    return filter_by_measurement(points, "node").filter(all_non_empty("node_ip"))


def filter_identified_counters(points: DataFrame) -> DataFrame:
    """Return counter points with a non-empty `node_ip` and `instance`, regardless of their value."""
    return filter_by_measurement(points, "application").filter(
        all_non_empty("node_ip", "instance")
    )


def filter_cpu_idle(points: DataFrame) -> DataFrame:
    """Return points that report a node's CPU idle percentage."""
    return filter_chartable(filter_by_measurement(points, "cpu")).filter(
        F.col("instance") == "idle"
    )


def filter_up_to(
    points: DataFrame, now: DatetimeLike, time_col: str = "ingest_time"
) -> DataFrame:
    """Return points at or before `now`."""
    return points.filter(F.col(time_col) <= timestamp_literal(now))


def filter_recent(
    points: DataFrame,
    lookback_seconds: int,
    now: DatetimeLike,
    time_col: str = "ingest_time",
) -> DataFrame:
    """Return points in the interval (now - lookback_seconds, now], pruning date partitions where possible."""
    start = subtract_seconds(now, lookback_seconds)
    if time_col == "ingest_time" and "ingest_date" in points.columns:
        points = points.filter(
            F.col("ingest_date").between(start.date(), as_utc(now).date())
        )
    return filter_up_to(points, now, time_col).filter(
        F.col(time_col) > timestamp_literal(start)
    )


def ingested_between(points: DataFrame, first_us: int, last_us: int) -> Column:
    """Build a predicate for ingest_time between two inclusive bounds, given in epoch microseconds.

    The predicate supports partition pruning and predicate pushdown.
    """
    conditions = []
    for compare, bound_us in ((operator.ge, first_us), (operator.le, last_us)):
        if bound_us in _VALID_MICROS_RANGE:
            bound_time = from_epoch_micros(bound_us)
            conditions.append(
                compare(F.col("ingest_time"), timestamp_literal(bound_time))
            )
            if "ingest_date" in points.columns:
                conditions.append(compare(F.col("ingest_date"), bound_time.date()))
    return all_of(*conditions)


def tag(name: str) -> Column:
    """Return a value from the `tags` map, or null if it is missing."""
    return F.col("tags")[name].alias(name)


def device_tags() -> list[Column]:
    """Return the tags that identify a host's disks and interfaces, defaulting to empty strings."""
    return [null_to_empty(tag(name)).alias(name) for name in DEVICE_TAGS]


def chart_tags(get_tag: Callable[[str], Column] = tag) -> list[Column]:
    """Return tags like `device_tags`, but also empty where the measurement's chart is not grouped by that tag."""

    def get_tag_if_charted(name: str) -> Column:
        measurement_names = [
            measurement.name
            for measurement in MEASUREMENTS.values()
            if name in measurement.chart_tags
        ]
        return F.when(F.col("measurement").isin(measurement_names), get_tag(name))

    return [null_to_empty(get_tag_if_charted(name)).alias(name) for name in DEVICE_TAGS]


def last_written(condition: Column, value: Column | str = "point_value") -> Column:
    """Return the value of a group's most recently written point that matches `condition`."""
    return F.max_by(value, F.when(condition, F.col("point_id")))


def point_totals() -> list[Column]:
    """Return mergeable count, sum and max aggregates, from which any chart value can be derived."""
    return [
        F.count("*").alias("point_count"),
        F.sum("point_value").alias("sum_value"),
        F.max("point_value").alias("max_value"),
    ]


def merged_totals() -> list[Column]:
    """Return aggregates that merge the `point_totals` of several groups."""
    return [
        F.sum("point_count").alias("point_count"),
        F.sum("sum_value").alias("sum_value"),
        F.max("max_value").alias("max_value"),
    ]


def chart_value() -> Column:
    """Derive the chart value from `point_totals`, using the aggregate configured for the row's measurement."""
    measurement = F.col("measurement")
    return (
        F.when(
            measurement.isin(charts_with_aggregate("mean")),
            F.col("sum_value") / F.col("point_count"),
        )
        .when(measurement.isin(charts_with_aggregate("max")), F.col("max_value"))
        .when(measurement.isin(charts_with_aggregate("sum")), F.col("sum_value"))
        .alias("bucket_value")
    )
