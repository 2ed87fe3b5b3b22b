"""Jobs for host health, identity, clock skew and capacity reporting."""

from pyspark.sql import DataFrame, SparkSession

from tallyfleet.functions.clock import DatetimeLike
from tallyfleet.operators import availability, capacity, clocks, configs, health
from tallyfleet.plans import AS_OF
from tallyfleet.sources.folders import new_shared_path
from tallyfleet.sources.inputs import (
    DEFAULT_INTAKE,
    Intake,
    read_stream,
    read_table,
    read_tables,
)
from tallyfleet.streaming.health import CpuAlarms, UptimeSessions
from tallyfleet.streaming.silence import SilenceEvents


def node_liveness(
    spark: SparkSession, data_dir: str, now: DatetimeLike = AS_OF
) -> DataFrame:
    """Classify each node as alive, silent or never seen, based on the age of its last heartbeat."""
    return health.classify_liveness(
        *read_tables(spark, data_dir, "points", "node_catalog"), now
    )


def heartbeat_outages(
    spark: SparkSession, data_dir: str, now: DatetimeLike = AS_OF
) -> DataFrame:
    """Find heartbeat gaps longer than one minute for each node, including ongoing outages."""
    return health.detect_outages(read_table(spark, data_dir, "points"), now)


def stream_silence_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
    silence_seconds: int = health.SILENCE_SECONDS,
    max_ahead_seconds: int | None = None,
) -> DataFrame:
    """Emit one event per node heartbeat timeout and one per recovery, as soon as each is due.

    All pending files are processed in one batch. If `max_files` is set, files must arrive in event-time order.
    If `max_ahead_seconds` is set, heartbeats timestamped further in the future than that are quarantined.
    """
    job = SilenceEvents(
        spark,
        out_dir or new_shared_path(spark, "silences"),
        silence_seconds,
        max_ahead_seconds,
    )
    return job.run(
        read_stream(spark, data_dir, "points", intake.whole_backlog()), intake
    )


def collection_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each agent's expected samples with the store to find non-reporting inputs, pauses and lost samples."""
    agent_configs, points = read_tables(spark, data_dir, "agent_configs", "points")
    return availability.count_missing_samples(
        configs.parse_configs(agent_configs), points
    )


def node_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of host upgrades, resizes and rollbacks; the catalogue only keeps current values."""
    return health.build_attribute_versions(read_table(spark, data_dir, "points"))


def node_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses shared by multiple hosts, which the catalogue and charts silently merge."""
    return health.find_identity_conflicts(read_table(spark, data_dir, "points"))


def stream_uptime_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
) -> DataFrame:
    """Incrementally sessionize each host's heartbeats; a late heartbeat can merge two sessions."""
    job = UptimeSessions(spark, out_dir or new_shared_path(spark, "uptime"))
    return job.run(read_stream(spark, data_dir, "points", intake), intake)


def stream_cpu_alarms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
) -> DataFrame:
    """Incrementally maintain one alarm for each period of sustained CPU saturation on a host."""
    job = CpuAlarms(spark, out_dir or new_shared_path(spark, "cpu-alarms"))
    return job.run(read_stream(spark, data_dir, "points", intake), intake)


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each host's lag between sample time and ingest time to detect late data and clock skew."""
    return clocks.build_lag_report(read_table(spark, data_dir, "points"))


def two_clock_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fleet-wide counter charts bucketed by sample time with those bucketed by ingest time."""
    return clocks.compare_clocks(read_table(spark, data_dir, "points"))


def top_cpu_nodes(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` nodes by CPU utilisation for each hour."""
    return capacity.busiest_nodes(read_table(spark, data_dir, "points"), count)


def filesystem_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report space and inode usage for each file system from its latest valid sample."""
    return capacity.disk_usage(read_table(spark, data_dir, "points"))


def disk_fill_forecast(
    spark: SparkSession, data_dir: str, now: DatetimeLike = AS_OF
) -> DataFrame:
    """Estimate each file system's daily growth and the number of days until it is full."""
    return capacity.disk_forecast(read_table(spark, data_dir, "points"), now)


def interface_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert network samples to bit rates and compare them with the link speed as of the sample time."""
    return capacity.link_utilisation(read_table(spark, data_dir, "points"))
