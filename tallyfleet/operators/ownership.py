"""Counter and host metrics for each module, service and project in the ownership tree.

Points are always pre-aggregated per instance or per node before being joined to their owners.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    DatetimeLike,
    bucket_start,
    add_seconds,
    utc_date,
)
from tallyfleet.functions.text import all_non_empty, present
from tallyfleet.measurements import APPLICATION
from tallyfleet.operators.catalog import PAIR_KEY
from tallyfleet.operators.charts import FillStrategy, chart
from tallyfleet.operators.health import SILENCE_SECONDS
from tallyfleet.operators.joins import salted_join, spread_join
from tallyfleet.operators.keyed import summed
from tallyfleet.operators.points import (
    filter_cpu_idle,
    filter_by_measurement,
    filter_recent,
)
from tallyfleet.operators.reach import aggregate_reachable_nodes
from tallyfleet.operators.spans import aggregate_spans
from tallyfleet.operators.tree import (
    ENTRY_KEYS,
    PATH_COLUMNS,
    expand_to_all_levels,
    holdings,
    modules,
    find_orphans,
)
from tallyfleet.sources.folders import materialize

MOVING_WINDOW_MINUTES = 5

# Sentinel for unbounded validity intervals, in microseconds; far beyond any timestamp, but safe from overflow.
_OPEN_END = 2**61


def build_module_drilldown(
    entries: DataFrame,
    mapping: DataFrame,
    points: DataFrame,
    time_range: str,
    now: DatetimeLike,
) -> DataFrame:
    """Return each module's counter totals per instance, mapped node and time bucket, omitting empty buckets."""
    totals_df = chart(
        _filter_counter_values(points),
        PAIR_KEY,
        "sum",
        time_range,
        now,
        FillStrategy.OMIT,
    )
    mapped_df = totals_df.join(mapping, list(PAIR_KEY), "left_semi")
    owned_df = salted_join(
        mapped_df, holdings(entries), ["instance"], by=["node_ip", "bucket_start"]
    )
    return owned_df.select(*PATH_COLUMNS, *PAIR_KEY, "bucket_start", "sum_value")


def compute_daily_rollup(entries: DataFrame, points: DataFrame) -> DataFrame:
    """Compute daily counter totals per module, service and project, counting each instance once per owner."""
    ownership_df = (
        expand_to_all_levels(holdings(entries))
        .select(*ENTRY_KEYS, "instance")
        .distinct()
    )
    daily_df = materialize(
        _filter_counter_values(points)
        .groupBy(*PAIR_KEY, utc_date("ingest_time").alias("ingest_date"))
        .agg(F.sum("point_value").alias("sum_value"))
    )
    totals_df = (
        spread_join(
            ownership_df,
            summed(daily_df.drop("node_ip"), ["instance", "ingest_date"]),
            ["instance"],
            by=ENTRY_KEYS,
        )
        .groupBy(*ENTRY_KEYS, "ingest_date")
        .agg(
            F.sum("sum_value").alias("sum_value"), F.count("*").alias("instance_count")
        )
    )
    node_counts_df = aggregate_reachable_nodes(
        ownership_df,
        daily_df.filter(all_non_empty("node_ip")),
        ENTRY_KEYS,
        by=["ingest_date"],
    )
    joined_df = totals_df.join(node_counts_df, [*ENTRY_KEYS, "ingest_date"], "left")
    return joined_df.select(
        *totals_df.columns, F.zeroifnull("node_count").alias("node_count")
    )


def compute_historical_rollup(
    ownership_history: DataFrame, points: DataFrame
) -> DataFrame:
    """Compute daily counter totals, attributing each point to its instance's owners as of ingest time.

    `ownership_history` holds the non-overlapping intervals in which an entry owned an instance,
    from `valid_from` to `valid_to` (null if unbounded).
    """
    spans_df = ownership_history.select(
        *ENTRY_KEYS,
        "instance",
        F.coalesce(F.unix_micros("valid_from"), F.lit(-_OPEN_END)).alias("first_us"),
        F.coalesce(F.unix_micros("valid_to"), F.lit(_OPEN_END)).alias("end_us"),
        F.lit(DAY).alias("bucket_seconds"),
    )
    totals_df = aggregate_spans(
        _filter_counter_values(points),
        spans_df,
        ["instance"],
        [],
        coarse_seconds=DAY,
        fine_seconds=MINUTE,
    )
    return totals_df.groupBy(
        *ENTRY_KEYS, utc_date("bucket_start").alias("ingest_date")
    ).agg(
        F.sum("sum_value").alias("sum_value"),
        F.sum("point_count").alias("point_count"),
        F.count("*").alias("instance_count"),
    )


def compute_moving_totals(points: DataFrame, ownership_df: DataFrame) -> DataFrame:
    """Compute each module's counter totals over five-minute windows of sample_time, sliding by one minute.

    `ownership_df` maps modules to instances, as returned by `holdings`.
    """
    minute_totals_df = (
        _filter_counter_values(points)
        .filter(present("sample_time"))
        .groupBy("instance", bucket_start("sample_time", MINUTE).alias("minute"))
        .agg(F.sum("point_value").alias("sum_value"), F.count("*").alias("point_count"))
    )
    window_starts = F.array(
        *[
            add_seconds("minute", -offset * MINUTE)
            for offset in range(MOVING_WINDOW_MINUTES)
        ]
    )
    owned_df = salted_join(minute_totals_df, ownership_df, ["instance"], by=["minute"])
    module_totals_df = summed(owned_df.drop("instance"), [*PATH_COLUMNS, "minute"])
    return summed(
        module_totals_df.withColumn("window_start", F.explode(window_starts)).drop(
            "minute"
        ),
        [*PATH_COLUMNS, "window_start"],
    )


def compute_module_host_load(
    entries: DataFrame, mapping: DataFrame, points: DataFrame, now: DatetimeLike
) -> DataFrame:
    """Compute the CPU utilization of each module's nodes over the last hour, counting each node once per module."""
    idle_df = filter_cpu_idle(filter_recent(points, HOUR, now))
    node_load_df = idle_df.groupBy("node_ip").agg(
        F.avg(100 - F.col("point_value")).alias("value")
    )
    module_load_df = modules(entries).join(
        aggregate_reachable_nodes(
            holdings(entries), mapping, PATH_COLUMNS, node_load_df
        ),
        list(PATH_COLUMNS),
        "left",
    )
    return module_load_df.select(
        *PATH_COLUMNS,
        F.zeroifnull("node_count").alias("node_count"),
        F.zeroifnull("value_count").alias("reporting_count"),
        F.try_divide("value_sum", "value_count").alias("mean_busy"),
        F.col("value_max").alias("max_busy"),
    )


def compute_outage_impact(
    entries: DataFrame, mapping: DataFrame, points: DataFrame, now: DatetimeLike
) -> DataFrame:
    """Count each module's nodes with no recent heartbeat and instances with no live node, and derive its status."""
    heartbeats_df = filter_recent(
        filter_by_measurement(points, "node"), SILENCE_SECONDS, now
    )
    live_nodes_df = heartbeats_df.select(
        "node_ip", F.lit(1.0).alias("value")
    ).distinct()
    liveness_df = spread_join(
        mapping, live_nodes_df, ["node_ip"], by=["instance"], how="left"
    )
    down_instances_df = (
        liveness_df.groupBy("instance")
        .agg(F.count("value").alias("live_nodes"))
        .filter("live_nodes = 0")
    )
    impacted_df = spread_join(
        holdings(entries), down_instances_df, ["instance"], by=PATH_COLUMNS
    )
    down_counts_df = impacted_df.groupBy(*PATH_COLUMNS).agg(
        F.count("*").alias("dark_instances")
    )
    status_sql = """
        CASE WHEN node_count IS NULL THEN 'unmapped' WHEN value_count = 0 THEN 'down'
             WHEN value_count < node_count THEN 'degraded' ELSE 'up' END
    """
    return (
        modules(entries)
        .join(
            aggregate_reachable_nodes(
                holdings(entries), mapping, PATH_COLUMNS, live_nodes_df
            ),
            list(PATH_COLUMNS),
            "left",
        )
        .join(down_counts_df, list(PATH_COLUMNS), "left")
        .selectExpr(
            *PATH_COLUMNS,
            "node_count",
            "node_count - value_count AS silent_count",
            "dark_instances",
            f"{status_sql} AS status",
        )
        .fillna(0)
    )


def module_hosts(entries: DataFrame, mapping: DataFrame, nodes: DataFrame) -> DataFrame:
    """List each module's nodes with their catalog attributes and the number of the module's instances they run.

    A module without nodes gets one row with an empty `node_ip`. `is_orphan` flags a missing project or service.
    """
    mapped_df = spread_join(
        mapping.select(*PAIR_KEY), holdings(entries), ["instance"], by=["node_ip"]
    )
    mapped_df = materialize(
        mapped_df.groupBy(*PATH_COLUMNS, "node_ip").agg(
            F.count("*").alias("instance_count")
        )
    )
    unmapped_df = modules(entries).join(
        mapped_df.select(*PATH_COLUMNS).distinct(), list(PATH_COLUMNS), "left_anti"
    )
    hosts_df = mapped_df.unionByName(
        unmapped_df.selectExpr(*PATH_COLUMNS, "'' AS node_ip", "0L AS instance_count")
    )
    orphans_df = modules(find_orphans(entries)).selectExpr(
        *PATH_COLUMNS, "true AS is_orphan"
    )
    catalog_cols = ["node_name", "os", "os_release", "platform", "ncpus", "last_seen"]
    hosts_df = salted_join(
        hosts_df, orphans_df, PATH_COLUMNS, by=["node_ip"], how="left"
    )
    hosts_df = salted_join(
        hosts_df,
        nodes.selectExpr("*", "true AS node_known"),
        ["node_ip"],
        by=PATH_COLUMNS,
        how="left",
    )
    return hosts_df.select(
        *PATH_COLUMNS,
        "node_ip",
        "instance_count",
        "node_known",
        *catalog_cols,
        "is_orphan",
    ).fillna(False)


def build_coverage_report(
    points: DataFrame, instances: DataFrame, mapping: DataFrame, entries: DataFrame
) -> DataFrame:
    """Report each known counter's coverage across the catalog, node mapping, ownership tree and points table."""
    references_df = filter_by_measurement(points, APPLICATION.name).select(
        "instance", "ingest_time"
    )
    for source, source_df in {
        "catalog": instances,
        "mapping": mapping,
        "tree": holdings(entries),
    }.items():
        references_df = references_df.unionByName(
            source_df.select("instance", F.lit(source).alias("source")),
            allowMissingColumns=True,
        )
    return (
        references_df.filter(all_non_empty("instance"))
        .groupBy("instance")
        .agg(
            F.expr("count_if(source = 'catalog') > 0").alias("in_catalog"),
            F.expr("count_if(source = 'mapping')").alias("mapped_nodes"),
            F.expr("count_if(source = 'tree')").alias("module_count"),
            F.max("ingest_time").alias("last_reported"),
        )
    )


def _filter_counter_values(points: DataFrame) -> DataFrame:
    return filter_by_measurement(points, APPLICATION.name).filter(
        present("instance", "point_value")
    )
