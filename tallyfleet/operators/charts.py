"""Time-bucketed charts over the points table, with gap filling."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.functions.clock import (
    DatetimeLike,
    bucket_start,
    from_epoch_micros,
    timestamp_literal,
    format_iso_timestamp,
    add_seconds,
    whole_seconds_between,
)
from tallyfleet.functions.json_text import with_column_evaluated_once
from tallyfleet.functions.ranges import TimeRange
from tallyfleet.functions.text import present
from tallyfleet.measurements import (
    APPLICATION,
    CHARTS,
    DEVICE_TAGS,
    HOST_CHARTS,
    get_host_chart_measurement,
)
from tallyfleet.operators.keyed import latest
from tallyfleet.operators.points import (
    SERIES_KEYS,
    chart_tags,
    chart_value,
    filter_chartable,
    device_tags,
    merged_totals,
    filter_by_measurement,
    point_totals,
    filter_recent,
    filter_up_to,
)
from tallyfleet.operators.wildcards import WILDCARD, matches_names, require_parameters
from tallyfleet.session import get_shuffle_partitions

# The longest standard chart has 4,321 buckets.
CHUNK_LENGTH = 5000

_AGGREGATES = {"mean": F.avg, "max": F.max, "sum": F.sum}


class FillStrategy(StrEnum):
    """How to fill a bucket that has no points."""

    NULL = "null"
    ZERO = "zero"
    PREVIOUS = "previous"
    OMIT = "omit"


def chart(
    points: DataFrame,
    series_keys: Sequence[str],
    method: str,
    time_range: str,
    now: DatetimeLike,
    fill: FillStrategy = FillStrategy.NULL,
    clock: str = "ingest_time",
) -> DataFrame:
    """Return the mean, max or sum of each series per bucket as `<method>_value`, with the bucket's `point_count`.

    The range determines the bucket width. A series with a point in range gets every bucket from the one containing
    the range's start through the one containing `now`. `clock` is the time column: ingest_time or sample_time.
    """
    parsed_range = TimeRange.parse(time_range)
    value_col = f"{method}_value"
    buckets = (
        filter_recent(points, parsed_range.seconds, now, clock)
        .groupBy(
            *series_keys,
            bucket_start(clock, parsed_range.bucket_seconds).alias("bucket_start"),
        )
        .agg(
            _AGGREGATES[method]("point_value").alias(value_col),
            F.count("*").alias("point_count"),
        )
    )
    return fill_gaps(
        buckets, series_keys, value_col, parsed_range, now, FillStrategy(fill)
    )


def fill_gaps(
    buckets: DataFrame,
    series_keys: Sequence[str],
    value_col: str,
    parsed_range: TimeRange,
    now: DatetimeLike,
    fill: FillStrategy = FillStrategy.NULL,
) -> DataFrame:
    """Add the missing buckets of each series according to `fill`.

    Each non-empty bucket generates the empty ones up to the next. The dense grid, which can be far larger than
    the input, is therefore never joined or shuffled. A series has no more rows than the grid has buckets.
    """
    if fill == FillStrategy.OMIT:
        return buckets
    starts = parsed_range.bucket_starts(now)
    first_us, last_us, step_us = (
        F.lit(micros).cast("bigint") for micros in (starts[0], starts[-1], starts.step)
    )
    bucket_us = F.unix_micros("bucket_start")
    slot_us = F.col("slot")
    series_window = Window.partitionBy(*series_keys).orderBy("bucket_start")
    fill_exprs = {
        FillStrategy.NULL: F.when(slot_us == bucket_us, F.col(value_col)),
        FillStrategy.ZERO: F.when(slot_us == bucket_us, F.col(value_col)).otherwise(
            0.0
        ),
        FillStrategy.PREVIOUS: F.when(slot_us >= bucket_us, F.col(value_col)),
    }
    # Set the partition count explicitly: Spark would size partitions by the sparse input, not by the exploded rows.
    return (
        buckets.repartition(get_shuffle_partitions(buckets), *series_keys)
        .withColumns(
            {
                "first_slot": F.when(
                    F.lag(bucket_us).over(series_window).isNull(), first_us
                ).otherwise(bucket_us),
                "last_slot": F.coalesce(
                    F.lead(bucket_us).over(series_window) - step_us, last_us
                ),
            }
        )
        .withColumn("slot", F.explode(F.sequence("first_slot", "last_slot", step_us)))
        .select(
            *series_keys,
            F.timestamp_micros(slot_us).alias("bucket_start"),
            fill_exprs[fill].alias(value_col),
            F.when(slot_us == bucket_us, F.col("point_count"))
            .otherwise(0)
            .alias("point_count"),
        )
    )


def build_host_chart(
    points: DataFrame,
    measurement: str,
    time_range: str,
    now: DatetimeLike,
    node: str | None = None,
    fill: FillStrategy = FillStrategy.NULL,
    clock: str = "ingest_time",
) -> DataFrame:
    """Chart a host measurement with its configured aggregate, for all nodes or only the IP address `node`."""
    chart_spec = get_host_chart_measurement(measurement)
    series_keys = ["node_ip", "instance", *chart_spec.chart_tags]
    selected = _filter_by_node(
        filter_chartable(filter_by_measurement(points, measurement)), node
    ).select("*", *chart_tags())
    return chart(
        selected, series_keys, chart_spec.method, time_range, now, fill, clock
    ).drop("point_count")


def build_all_charts(
    points: DataFrame, time_range: str, now: DatetimeLike
) -> DataFrame:
    """Return the non-empty buckets of every charted series, with its measurement's aggregate as `bucket_value`."""
    parsed_range = TimeRange.parse(time_range)
    totals = aggregate_bucket_totals(
        filter_recent(points, parsed_range.seconds, now),
        parsed_range.bucket_seconds,
        "ingest_time",
    )
    return totals.select(*SERIES_KEYS, "bucket_start", chart_value(), "point_count")


def build_charts_from_tiers(
    tiers: DataFrame,
    time_range: str,
    now: DatetimeLike,
    node: str | None = None,
    fill: FillStrategy = FillStrategy.OMIT,
) -> DataFrame:
    """Chart all measurements from the rollup tier matching the range, as `bucket_value` and `point_count`.

    Raw points are not read, so the two partial buckets at the range boundaries are counted in full.
    """
    parsed_range = TimeRange.parse(time_range)
    starts = parsed_range.bucket_starts(now)
    in_range = F.col("bucket_start").between(
        *[timestamp_literal(from_epoch_micros(starts[index])) for index in (0, -1)]
    )
    buckets = (
        _filter_by_node(filter_by_measurement(tiers, *CHARTS), node)
        .filter((F.col("bucket_seconds") == parsed_range.bucket_seconds) & in_range)
        .groupBy(
            "measurement", "node_ip", "instance", *chart_tags(F.col), "bucket_start"
        )
        .agg(*merged_totals())
        .select(*SERIES_KEYS, "bucket_start", chart_value(), "point_count")
    )
    return fill_gaps(
        buckets, SERIES_KEYS, "bucket_value", parsed_range, now, FillStrategy(fill)
    )


def counter_chart(
    points: DataFrame,
    time_range: str,
    now: DatetimeLike,
    node: str = WILDCARD,
    instance: str = WILDCARD,
    fill: FillStrategy = FillStrategy.NULL,
    clock: str = "ingest_time",
) -> DataFrame:
    """Chart each counter summed over one node or "all", for one instance or "all"."""
    counters = filter_by_measurement(points, APPLICATION.name).filter(
        present("instance", "point_value")
    )
    selected = counters.filter(matches_names(node_ip=node, instance=instance))
    return chart(
        selected, ["instance"], APPLICATION.method, time_range, now, fill, clock
    ).drop("point_count")


def build_node_counter_chart(
    points: DataFrame, time_range: str, now: DatetimeLike
) -> DataFrame:
    """Chart each counter per node. Gaps are zero-filled, since a counter with no points has counted nothing."""
    counters = filter_chartable(filter_by_measurement(points, APPLICATION.name))
    return chart(
        counters,
        ["node_ip", "instance"],
        APPLICATION.method,
        time_range,
        now,
        FillStrategy.ZERO,
    )


def build_gauge_chart(
    points: DataFrame, time_range: str, now: DatetimeLike
) -> DataFrame:
    """Chart CPU and memory, forward-filling gaps with the last known mean and flagging them as `carried`."""
    gauges = filter_chartable(filter_by_measurement(points, "cpu", "memory"))
    filled = chart(
        gauges,
        ["measurement", "node_ip", "instance"],
        "mean",
        time_range,
        now,
        FillStrategy.PREVIOUS,
    )
    return filled.withColumn(
        "carried", F.expr("point_count = 0 AND mean_value IS NOT NULL")
    ).drop("point_count")


def sort_newest_first(df: DataFrame) -> DataFrame:
    """Sort a chart into response order: newest bucket first, then by series key."""
    series_keys = df.columns[: df.columns.index("bucket_start")]
    return df.orderBy(F.desc("bucket_start"), *series_keys)


def aggregate_bucket_totals(
    points: DataFrame, bucket_seconds: int, clock: str
) -> DataFrame:
    """Compute the mergeable `point_totals` per charted series and bucket; `chart_value` derives the final value."""
    return (
        filter_chartable(filter_by_measurement(points, *CHARTS))
        .filter(present(clock))
        .groupBy(
            "measurement",
            "node_ip",
            "instance",
            *chart_tags(),
            bucket_start(clock, bucket_seconds).alias("bucket_start"),
        )
        .agg(*point_totals())
    )


def pack_series(
    buckets: DataFrame, series_keys: Sequence[str], chunk_length: int = CHUNK_LENGTH
) -> DataFrame:
    """Pack each series into `bucket_values` arrays, from `newest_bucket` back to `oldest_bucket`, with nulls for gaps.

    `buckets` must have those two bounds, `bucket_seconds`, and each non-empty bucket's `bucket_start` and `bucket_value`.
    An output row holds at most `chunk_length` values, with its `chunk_no` and its own `newest_bucket`. Only non-empty
    buckets are collected; the nulls between them, and entirely empty chunks, are generated after the shuffle.
    """
    bucket_seconds = F.col("bucket_seconds")
    chunk_no = F.col("chunk_no")
    source_chunk_no = F.col("own_no")

    def bucket_offset(start_col: str) -> Column:
        return (
            whole_seconds_between(start_col, "newest_bucket") / bucket_seconds
        ).cast("int")

    def chunk_index(start_col: str) -> Column:
        return (bucket_offset(start_col) / chunk_length).cast("int")

    def null_array(count: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("double"), count)

    def offset_or_chunk_end(index: Column | int) -> Column:
        chunk_end = F.least(
            bucket_offset("oldest_bucket") + 1, (chunk_no + 1) * chunk_length
        )
        return F.coalesce(F.get("filled", index)["place"], chunk_end)

    def pad_to_next_bucket(bucket: Column, index: Column) -> Column:
        return F.concat(
            F.array(bucket["bucket_value"]),
            null_array(offset_or_chunk_end(index + 1) - bucket["place"] - 1),
        )

    series_window = Window.partitionBy(*series_keys).orderBy(source_chunk_no)
    first_chunk = F.when(
        F.lag(source_chunk_no).over(series_window).isNull(), 0
    ).otherwise(source_chunk_no)
    last_chunk = F.coalesce(
        F.lead(source_chunk_no).over(series_window) - 1, chunk_index("oldest_bucket")
    )
    non_empty_buckets = F.sort_array(
        F.collect_list(
            F.struct(bucket_offset("bucket_start").alias("place"), "bucket_value")
        )
    )
    values = F.concat(
        null_array(offset_or_chunk_end(0) - chunk_no * chunk_length),
        F.flatten(F.transform("filled", pad_to_next_bucket)),
    )
    chunk_newest_bucket = add_seconds(
        "newest_bucket", -chunk_no.cast("bigint") * chunk_length * bucket_seconds
    )
    return (
        buckets.repartition(*series_keys)
        .groupBy(
            *series_keys,
            bucket_seconds,
            "newest_bucket",
            "oldest_bucket",
            chunk_index("bucket_start").alias("own_no"),
        )
        .agg(non_empty_buckets.alias("filled"))
        .withColumn("chunk_no", F.sequence(first_chunk, last_chunk))
        .withColumn("chunk_no", F.explode(chunk_no))
        .withColumn(
            "filled",
            F.when(chunk_no == source_chunk_no, F.col("filled")).otherwise(F.array()),
        )
        .select(
            *series_keys,
            bucket_seconds,
            chunk_no,
            chunk_newest_bucket.alias("newest_bucket"),
            values.alias("bucket_values"),
        )
    )


def build_packed_charts(
    points: DataFrame, time_range: str, now: DatetimeLike, node: str | None = None
) -> DataFrame:
    """Build all host charts for one node or all nodes, with one row per series and chunk, values newest first."""
    parsed_range = TimeRange.parse(time_range)
    starts = parsed_range.bucket_starts(now)
    selected = _filter_by_node(
        filter_recent(
            filter_by_measurement(points, *HOST_CHARTS), parsed_range.seconds, now
        ),
        node,
    )
    buckets = aggregate_bucket_totals(
        selected, parsed_range.bucket_seconds, "ingest_time"
    ).select(
        "*",
        chart_value(),
        F.lit(parsed_range.bucket_seconds).alias("bucket_seconds"),
        F.timestamp_micros(F.lit(starts[0])).alias("oldest_bucket"),
        F.timestamp_micros(F.lit(starts[-1])).alias("newest_bucket"),
    )
    return pack_series(
        buckets, ["node_ip", "measurement", "instance", *DEVICE_TAGS]
    ).drop("bucket_seconds", "chunk_no")


def build_chart_responses(packed_charts: DataFrame, time_range: str) -> DataFrame:
    """Group `build_packed_charts` output into one response per node, measurement and chunk.

    Each response holds the tags, times and values of its series.
    """
    bucket_seconds = TimeRange.parse(time_range).bucket_seconds
    tags = F.struct(
        "instance", *[F.nullif(name, F.lit("")).alias(name) for name in DEVICE_TAGS]
    )
    series = F.sort_array(
        F.collect_list(
            F.struct(tags.alias("tags"), F.col("bucket_values").alias("values"))
        )
    )
    responses = packed_charts.groupBy("node_ip", "measurement", "newest_bucket").agg(
        series.alias("series")
    )
    times = F.transform(
        F.col("series")[0]["values"],
        lambda _, offset: format_iso_timestamp(
            add_seconds("newest_bucket", -offset.cast("bigint") * bucket_seconds)
        ),
    )
    series_with_times = F.transform(
        "series", lambda entry: entry.withField("times", F.col("times"))
    )
    return with_column_evaluated_once(responses, "times", times).select(
        "node_ip", "measurement", series_with_times.alias("series")
    )


def get_latest_values(points: DataFrame, now: DatetimeLike) -> DataFrame:
    """Return the latest point as of `now` for every series of every measurement, regardless of age.

    Selecting whole rows would sort all points. Encoding the write order as one number and adding the host name to
    the grouping keys lets a hash aggregation do nearly all the work first.
    """
    write_order = F.expr(
        f"cast(unix_micros(ingest_time) AS DECIMAL(18, 0)) * {2**64}BD + point_id"
    )
    latest_per_host = (
        filter_chartable(filter_up_to(points, now))
        .withColumn("write_order", write_order)
        .groupBy("measurement", "node_ip", "instance", *device_tags(), "node_name")
        .agg(
            F.max("write_order").alias("write_order"),
            F.max("ingest_time").alias("ingest_time"),
            F.max_by("point_value", "write_order").alias("point_value"),
        )
    )
    return latest(latest_per_host, SERIES_KEYS, ["write_order"]).drop("write_order")


def _filter_by_node(points: DataFrame, node: str | None) -> DataFrame:
    if node is None:
        return points
    require_parameters(node=node)
    return points.filter(F.col("node_ip") == node)
