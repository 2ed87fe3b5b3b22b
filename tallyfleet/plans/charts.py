"""Node and counter chart jobs. The time range determines the bucket width; malformed ranges are rejected."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.functions.clock import DatetimeLike
from tallyfleet.operators import charts
from tallyfleet.operators.wildcards import WILDCARD
from tallyfleet.plans import AS_OF
from tallyfleet.plans.maintenance import downsample_tiers
from tallyfleet.sources.folders import new_shared_path
from tallyfleet.sources.inputs import DEFAULT_INTAKE, Intake, read_stream, read_table
from tallyfleet.sources.stores import tier_store
from tallyfleet.sources.tables import save
from tallyfleet.streaming.charts import LatePointSplit, MetricBuckets

LONG_RANGES = ("7d", "30d", "90d")


def node_cpu_series(
    spark: SparkSession,
    data_dir: str,
    time_range: str = "1h",
    now: DatetimeLike = AS_OF,
    node: str | None = None,
) -> DataFrame:
    """Chart the mean of each CPU field for one or all nodes, with nulls for empty buckets."""
    return charts.build_host_chart(
        read_table(spark, data_dir, "points"), "cpu", time_range, now, node
    )


def node_memory_series(
    spark: SparkSession,
    data_dir: str,
    time_range: str = "1d",
    now: DatetimeLike = AS_OF,
    node: str | None = None,
) -> DataFrame:
    """Chart the mean of each memory field for one or all nodes, with nulls for empty buckets."""
    return charts.build_host_chart(
        read_table(spark, data_dir, "points"), "memory", time_range, now, node
    )


def node_net_series(
    spark: SparkSession,
    data_dir: str,
    time_range: str = "3h",
    now: DatetimeLike = AS_OF,
    node: str | None = None,
) -> DataFrame:
    """Chart network traffic and errors for one or all nodes, summed across each node's interfaces."""
    return charts.build_host_chart(
        read_table(spark, data_dir, "points"), "net", time_range, now, node
    )


def node_page_series(
    spark: SparkSession,
    data_dir: str,
    time_range: str = "30d",
    now: DatetimeLike = AS_OF,
    node: str | None = None,
) -> DataFrame:
    """Chart total page-ins and page-outs for one or all nodes, with nulls for empty buckets."""
    return charts.build_host_chart(
        read_table(spark, data_dir, "points"), "page", time_range, now, node
    )


def node_process_series(
    spark: SparkSession,
    data_dir: str,
    time_range: str = "7d",
    now: DatetimeLike = AS_OF,
    node: str | None = None,
) -> DataFrame:
    """Chart peak process counts by state for one or all nodes, with nulls for empty buckets."""
    return charts.build_host_chart(
        read_table(spark, data_dir, "points"), "process", time_range, now, node
    )


def node_filesystem_series(
    spark: SparkSession,
    data_dir: str,
    time_range: str = "12h",
    now: DatetimeLike = AS_OF,
    node: str | None = None,
) -> DataFrame:
    """Chart peak disk space and inode metrics per mount point and device for one or all nodes."""
    return charts.build_host_chart(
        read_table(spark, data_dir, "points"), "filesystem", time_range, now, node
    )


def node_interfaces_series(
    spark: SparkSession,
    data_dir: str,
    time_range: str = "90d",
    now: DatetimeLike = AS_OF,
    node: str | None = None,
) -> DataFrame:
    """Chart the mean link speed of each interface for one or all nodes, with nulls for empty buckets."""
    return charts.build_host_chart(
        read_table(spark, data_dir, "points"), "interfaces", time_range, now, node
    )


def application_series(
    spark: SparkSession,
    data_dir: str,
    time_range: str = "1d",
    now: DatetimeLike = AS_OF,
    node: str = WILDCARD,
    instance: str = WILDCARD,
) -> DataFrame:
    """Chart each counter instance's total across the fleet or for one node, with nulls for empty buckets."""
    return charts.counter_chart(
        read_table(spark, data_dir, "points"), time_range, now, node, instance
    )


def application_node_series(
    spark: SparkSession,
    data_dir: str,
    time_range: str = "1h",
    now: DatetimeLike = AS_OF,
) -> DataFrame:
    """Chart counter totals per node and instance, zero-filling empty buckets."""
    return charts.build_node_counter_chart(
        read_table(spark, data_dir, "points"), time_range, now
    )


def gauge_series_carry_forward(
    spark: SparkSession,
    data_dir: str,
    time_range: str = "6h",
    now: DatetimeLike = AS_OF,
) -> DataFrame:
    """Chart CPU and memory for every node, forward-filling gaps with the last known value."""
    return charts.build_gauge_chart(
        read_table(spark, data_dir, "points"), time_range, now
    )


def packed_chart_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_range: str = "1h",
    now: DatetimeLike = AS_OF,
) -> DataFrame:
    """Pack each node's seven host charts into one row per series, newest value first, and also write JSON responses."""
    out_dir = out_dir or new_shared_path(spark, "dashboards")
    packed_df = save(
        charts.build_packed_charts(
            read_table(spark, data_dir, "points"), time_range, now
        ),
        f"{out_dir}/series",
    )
    save(
        charts.build_chart_responses(packed_df, time_range),
        f"{out_dir}/replies",
        format="json",
    )
    return packed_df


def long_range_charts_from_tiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_range: str | None = None,
    now: DatetimeLike = AS_OF,
    node: str | None = None,
    fill: str = charts.FillStrategy.OMIT,
) -> DataFrame:
    """Build the 7d, 30d and 90d charts, or just `time_range`, from downsampled tiers; `fill="null"` keeps empty buckets.

    Reads the tiers stored in `data_dir` if there are any; otherwise writes them to `out_dir` first.
    """
    store = tier_store(spark, data_dir)
    tiers_df = (
        store.read() if store.commits() else downsample_tiers(spark, data_dir, out_dir)
    )
    chart_dfs = [
        charts.build_charts_from_tiers(tiers_df, chart_range, now, node, fill).select(
            F.lit(chart_range).alias("time_range"), "*"
        )
        for chart_range in (LONG_RANGES if time_range is None else [time_range])
    ]
    return reduce(DataFrame.union, chart_dfs)


def latest_series_values(
    spark: SparkSession, data_dir: str, now: DatetimeLike = AS_OF
) -> DataFrame:
    """Return the latest point of each series."""
    return charts.get_latest_values(read_table(spark, data_dir, "points"), now)


def stream_metric_buckets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
) -> DataFrame:
    """Aggregate the point stream into one-minute chart buckets for each measurement and node."""
    job = MetricBuckets(spark, out_dir or new_shared_path(spark, "metric-buckets"))
    return job.run(read_stream(spark, data_dir, "points", intake), intake)


def stream_late_point_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
) -> DataFrame:
    """Sum on-time, deduplicated counter samples per minute, counting late, early and duplicate points separately."""
    job = LatePointSplit(spark, out_dir or new_shared_path(spark, "late-points"))
    return job.run(read_stream(spark, data_dir, "points", intake), intake)
