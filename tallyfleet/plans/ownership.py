"""Jobs that report counters and hosts by the module, service and project that own them."""

from pyspark.sql import DataFrame, SparkSession

from tallyfleet.functions.clock import DatetimeLike
from tallyfleet.operators import availability, history, ownership
from tallyfleet.operators.replay import replay_commands
from tallyfleet.plans import AS_OF
from tallyfleet.plans.catalog import fleet_inventory
from tallyfleet.plans.tree import apply_view_commands, orphan_view_entries
from tallyfleet.session import run_concurrently
from tallyfleet.sources.folders import materialize, new_shared_path
from tallyfleet.sources.inputs import (
    DEFAULT_INTAKE,
    Intake,
    read_stream,
    read_table,
    read_tables,
)
from tallyfleet.sources.tables import save
from tallyfleet.streaming.catalog import CatalogSync
from tallyfleet.streaming.charts import ModuleCounters


def module_drilldown_series(
    spark: SparkSession,
    data_dir: str,
    time_range: str = "7d",
    now: DatetimeLike = AS_OF,
) -> DataFrame:
    """Build counter time series for each module, broken down by instance and mapped node."""
    return ownership.build_module_drilldown(
        *_read_ownership_tables(spark, data_dir), time_range, now
    )


def view_counter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counter totals per module, service and project, counting shared instances once per owner."""
    return ownership.compute_daily_rollup(
        *read_tables(spark, data_dir, "view_entries", "points")
    )


def counters_by_historic_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counter totals per module, service and project, using ownership as of each point's ingest time."""
    entries, commands, points = read_tables(
        spark, data_dir, "view_entries", "admin_commands", "points"
    )
    ownership_intervals, timed_commands = run_concurrently(
        spark,
        lambda: materialize(replay_commands(entries, commands).ownerships()),
        lambda: history.with_effective_times(commands),
    )
    return ownership.compute_historical_rollup(
        history.to_validity_intervals(ownership_intervals, timed_commands), points
    )


def module_host_load(
    spark: SparkSession, data_dir: str, now: DatetimeLike = AS_OF
) -> DataFrame:
    """Report the CPU utilisation of each module's hosts over the last hour."""
    return ownership.compute_module_host_load(
        *_read_ownership_tables(spark, data_dir), now
    )


def module_outage_impact(
    spark: SparkSession, data_dir: str, now: DatetimeLike = AS_OF
) -> DataFrame:
    """Report which modules are affected by nodes that have stopped sending heartbeats."""
    return ownership.compute_outage_impact(
        *_read_ownership_tables(spark, data_dir), now
    )


def module_availability(
    spark: SparkSession,
    data_dir: str,
    now: DatetimeLike = AS_OF,
    days: int = availability.REPORT_DAYS,
) -> DataFrame:
    """Report uptime, degraded time, downtime and outage count per module and day."""
    tables = read_tables(spark, data_dir, "view_entries", "instance_mapping", "points")
    return availability.module_availability(*tables, now, days)


def module_hosts_after_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
) -> DataFrame:
    """Sync nodes and mappings, apply the tree edits, and list each module's hosts from the resulting tables.

    Also writes the inventory of synced nodes and the orphaned entries of the edited tree.
    """
    out_dir = out_dir or new_shared_path(spark, "module-hosts")

    def sync_catalog() -> None:
        catalog_tables = read_tables(
            spark, data_dir, "node_catalog", "instance_mapping", "instance_catalog"
        )
        CatalogSync(spark, out_dir, *catalog_tables).run(
            read_stream(spark, data_dir, "points", intake), intake
        )
        save(fleet_inventory(spark, out_dir), f"{out_dir}/inventory")

    def apply_tree_edits() -> None:
        apply_view_commands(spark, data_dir, out_dir)
        save(orphan_view_entries(spark, out_dir), f"{out_dir}/orphans")

    run_concurrently(spark, sync_catalog, apply_tree_edits)
    return ownership.module_hosts(
        *read_tables(spark, out_dir, "view_entries", "instance_mapping", "node_catalog")
    )


def instance_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counter names across the store, catalogue, mapping and tree to find unowned or never-reported ones."""
    tables = read_tables(
        spark,
        data_dir,
        "points",
        "instance_catalog",
        "instance_mapping",
        "view_entries",
    )
    return ownership.build_coverage_report(*tables)


def stream_module_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
) -> DataFrame:
    """Maintain per-module counter totals over a five-minute sliding window from the point stream."""
    entries = read_table(spark, data_dir, "view_entries")
    job = ModuleCounters(
        spark, out_dir or new_shared_path(spark, "module-counters"), entries
    )
    return job.run(read_stream(spark, data_dir, "points", intake), intake)


def _read_ownership_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "view_entries", "instance_mapping", "points")
