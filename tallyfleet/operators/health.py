"""Host health and identity checks based on heartbeats and CPU samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    DatetimeLike,
    bucket_start,
    timestamp_literal,
    micros_between,
    whole_seconds_between,
)
from tallyfleet.functions.text import all_non_empty, present
from tallyfleet.measurements import HOST_KEY
from tallyfleet.operators.joins import spread_join
from tallyfleet.operators.ordered import SlicedWindow, slice_by_time
from tallyfleet.operators.points import (
    WRITE_ORDER,
    filter_heartbeats,
    filter_cpu_idle,
    tag,
    filter_up_to,
)
from tallyfleet.sources.folders import materialize

# A node sends a heartbeat about every ten seconds and is considered down after this timeout.
SILENCE_SECONDS = 60

# An alarm requires this many consecutive samples below the idle threshold, at most ALARM_GAP_SECONDS apart.
ALARM_SAMPLES = 3
ALARM_IDLE_PERCENT = 10
ALARM_GAP_SECONDS = 120

VERSION_TAGS = ("os", "os_release", "ncpus")


def get_last_heartbeats(points: DataFrame, now: DatetimeLike) -> DataFrame:
    """Return each IP address's `last_heartbeat` as of `now` and the whole seconds since then as `silent_seconds`."""
    latest = (
        filter_heartbeats(filter_up_to(points, now))
        .groupBy("node_ip")
        .agg(F.max("ingest_time").alias("last_heartbeat"))
    )
    return latest.withColumn(
        "silent_seconds",
        whole_seconds_between("last_heartbeat", timestamp_literal(now)),
    )


def classify_liveness(
    points: DataFrame, nodes: DataFrame, now: DatetimeLike
) -> DataFrame:
    """Classify every node that is in the catalog or has sent a heartbeat as alive, silent or never seen."""
    silent_seconds = F.col("silent_seconds")
    status = (
        F.when(silent_seconds < SILENCE_SECONDS, "alive")
        .when(silent_seconds.isNotNull(), "silent")
        .otherwise("never")
    )
    return (
        get_last_heartbeats(points, now)
        .join(nodes.select("node_ip", F.lit(True).alias("known")), "node_ip", "full")
        .select(
            "node_ip",
            F.isnotnull("known").alias("in_catalog"),
            "last_heartbeat",
            silent_seconds,
            status.alias("status"),
        )
    )


def detect_outages(points: DataFrame, now: DatetimeLike) -> DataFrame:
    """Find heartbeat gaps longer than a minute per IP address; `outage_end` is null for an ongoing outage.

    Such a gap cannot fit within a one-minute bucket, so heartbeats are pre-aggregated to one row per minute. The
    number of rows sorted per address is then bounded by the time range, however many hosts share the address.
    """
    gap_end = F.coalesce("outage_end", timestamp_literal(now))
    return (
        filter_heartbeats(filter_up_to(points, now))
        .groupBy("node_ip", bucket_start("ingest_time", SILENCE_SECONDS))
        .agg(
            F.min("ingest_time").alias("first_beat"),
            F.max("ingest_time").alias("outage_start"),
        )
        .withColumn(
            "outage_end",
            F.lead("first_beat").over(
                Window.partitionBy("node_ip").orderBy("first_beat")
            ),
        )
        .filter(
            micros_between("outage_start", gap_end)
            > SILENCE_SECONDS * MICROS_PER_SECOND
        )
        .select(
            "node_ip",
            "outage_start",
            "outage_end",
            whole_seconds_between("outage_start", gap_end).alias("outage_seconds"),
        )
    )


def build_attribute_versions(points: DataFrame) -> DataFrame:
    """Build SCD Type 2 host history from heartbeats, with a new version whenever os, os_release or ncpus changes."""
    heartbeats = (
        filter_heartbeats(points)
        .select(*HOST_KEY, *WRITE_ORDER, *map(tag, VERSION_TAGS))
        .filter(all_non_empty("node_name") & present(*VERSION_TAGS))
    )
    partial_runs = SlicedWindow(HOST_KEY, WRITE_ORDER).runs(
        slice_by_time(heartbeats, "ingest_time", 10 * MINUTE),
        F.struct(F.struct(*VERSION_TAGS).alias("tags"), "ingest_time"),
        lambda previous, current: ~previous["tags"].eqNullSafe(current["tags"]),
        **{name: F.first(name) for name in VERSION_TAGS},
        valid_from=F.min("ingest_time"),
        heartbeat_count=F.count("*"),
    )
    is_version_end = F.col("next_state.tags") != F.struct(*VERSION_TAGS)
    return partial_runs.groupBy(
        *HOST_KEY, F.col("run_no").cast("int").alias("version_no"), *VERSION_TAGS
    ).agg(
        F.min("valid_from").alias("valid_from"),
        F.max(F.when(is_version_end, F.col("next_state.ingest_time"))).alias(
            "valid_to"
        ),
        F.sum("heartbeat_count").alias("heartbeat_count"),
    )


def find_identity_conflicts(points: DataFrame) -> DataFrame:
    """Find hosts that share an IP address, and count the minutes in which each overlapped with another."""
    hosts = materialize(
        filter_heartbeats(points)
        .filter(all_non_empty("node_name"))
        .groupBy(*HOST_KEY, bucket_start("ingest_time", MINUTE).alias("minute"))
        .agg(
            F.min("ingest_time").alias("first_seen"),
            F.max("ingest_time").alias("last_seen"),
        )
        .withColumn(
            "shared", F.count("*").over(Window.partitionBy("node_ip", "minute")) > 1
        )
        .groupBy(*HOST_KEY)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.count_if("shared").alias("shared_minutes"),
        )
    )
    shared_ips = (
        hosts.groupBy("node_ip")
        .agg(F.count("*").alias("name_count"))
        .filter("name_count > 1")
    )
    joined = spread_join(hosts, shared_ips, ["node_ip"], by=["node_name"])
    return joined.select(
        *HOST_KEY, "name_count", "first_seen", "last_seen", "shared_minutes"
    )


def get_heartbeat_times(points: DataFrame) -> DataFrame:
    """Return each host's distinct heartbeat event times, as reported by its own clock."""
    return (
        filter_heartbeats(points)
        .filter(all_non_empty("node_name") & present("sample_time"))
        .select(*HOST_KEY, "sample_time")
        .distinct()
    )


def sessions(
    heartbeat_times: DataFrame, existing_sessions: DataFrame | None = None
) -> DataFrame:
    """Sessionize the output of `get_heartbeat_times`, merging in `existing_sessions` built from other heartbeats.

    As in `detect_outages`, heartbeats are pre-aggregated to one row per host and minute before sorting.
    """
    intervals = heartbeat_times.groupBy(
        *HOST_KEY, bucket_start("sample_time", SILENCE_SECONDS).alias("minute")
    ).agg(
        F.min("sample_time").alias("session_start"),
        F.max("sample_time").alias("session_end"),
        F.count("*").alias("heartbeat_count"),
    )
    intervals = (
        intervals
        if existing_sessions is None
        else intervals.drop("minute").unionByName(existing_sessions)
    )
    host_window = Window.partitionBy(*HOST_KEY).orderBy("session_start")
    previous_end = F.max("session_end").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_gap",
            micros_between(previous_end, "session_start")
            > SILENCE_SECONDS * MICROS_PER_SECOND,
        )
        .withColumn("session_no", F.count_if("after_gap").over(host_window))
        .groupBy(*HOST_KEY, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("heartbeat_count").alias("heartbeat_count"),
        )
        .drop("session_no")
    )


def idle_samples(points: DataFrame) -> DataFrame:
    """Return CPU idle percentages that have a host name and a sample time. The result may contain duplicates."""
    valid_samples = filter_cpu_idle(points).filter(
        all_non_empty("node_name") & present("sample_time")
    )
    return valid_samples.select(*HOST_KEY, "sample_time", "point_id", "point_value")


def cpu_alarms(samples: DataFrame) -> DataFrame:
    """Detect periods of CPU saturation. `samples` must have one idle percentage per host and `sample_time`."""
    is_saturated = F.col("point_value") < ALARM_IDLE_PERCENT

    def starts_new_run(previous: Column, current: Column) -> Column:
        gap = micros_between(previous["sample_time"], current["sample_time"])
        return (previous["hot"] != current["hot"]) | (
            gap > ALARM_GAP_SECONDS * MICROS_PER_SECOND
        )

    def take_earliest(times: Column) -> Column:
        return F.slice(F.sort_array(times), 1, ALARM_SAMPLES)

    partial_runs = SlicedWindow(HOST_KEY, ["sample_time"]).runs(
        slice_by_time(samples, "sample_time", HOUR),
        F.struct(is_saturated.alias("hot"), "sample_time"),
        starts_new_run,
        opening=take_earliest(
            F.collect_list(F.when(is_saturated, F.col("sample_time")))
        ),
        last_hot_at=F.max("sample_time"),
        point_count=F.count("*"),
        min_idle=F.min("point_value"),
    )
    return (
        partial_runs.filter("size(opening) > 0")
        .groupBy(*HOST_KEY, "run_no")
        .agg(
            F.min(F.get("opening", 0)).alias("started_at"),
            F.get(
                take_earliest(F.flatten(F.collect_list("opening"))), ALARM_SAMPLES - 1
            ).alias("raised_at"),
            F.max("last_hot_at").alias("last_hot_at"),
            F.sum("point_count").alias("point_count"),
            F.min("min_idle").alias("min_idle"),
        )
        .filter(present("raised_at"))
    )
