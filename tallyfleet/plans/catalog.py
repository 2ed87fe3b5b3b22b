"""Jobs that sync, list and prune the node and counter instance catalogs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.functions.clock import DatetimeLike
from tallyfleet.operators import catalog
from tallyfleet.operators.wildcards import WILDCARD
from tallyfleet.plans import AS_OF
from tallyfleet.session import run_concurrently
from tallyfleet.sources.folders import materialize, new_shared_path
from tallyfleet.sources.inputs import (
    DEFAULT_INTAKE,
    Intake,
    read_stream,
    read_table,
    read_tables,
)
from tallyfleet.sources.schemas import TABLE_SCHEMAS
from tallyfleet.sources.tables import SnapshotTable, save
from tallyfleet.streaming.catalog import MappingSync, NodeSync


def stream_sync_nodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
) -> DataFrame:
    """Upsert each node's latest heartbeat from the point stream into the node catalog."""
    job = NodeSync(
        spark,
        out_dir or new_shared_path(spark, "node-sync"),
        read_table(spark, data_dir, "node_catalog"),
    )
    return job.run(read_stream(spark, data_dir, "points", intake), intake)


def stream_sync_mapping(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
) -> DataFrame:
    """Sync the instance-to-node mapping and instance catalog from the point stream, and return the mapping."""
    initial_dfs = read_tables(spark, data_dir, "instance_mapping", "instance_catalog")
    job = MappingSync(
        spark, out_dir or new_shared_path(spark, "mapping-sync"), *initial_dfs
    )
    return job.run(read_stream(spark, data_dir, "points", intake), intake)


def sync_node_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each node's latest heartbeat into the catalog and return the rows with their merge action.

    Each scheduled run resumes from the catalog that previous runs wrote to `out_dir`.
    """
    table = SnapshotTable(
        spark,
        f"{out_dir or new_shared_path(spark, 'node-sync')}/node_catalog",
        TABLE_SCHEMAS["node_catalog"],
    )
    initial_df, points_df = read_tables(spark, data_dir, "node_catalog", "points")
    merged_df = materialize(catalog.merge_nodes(table.read(initial_df), points_df))
    table.replace(merged_df)
    return merged_df


def sync_instance_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    look_back: str = "1m",
    now: DatetimeLike = AS_OF,
) -> DataFrame:
    """Merge the instances reported within the lookback window into the instance catalog and mapping.

    Each scheduled run resumes from the tables that previous runs wrote to `out_dir`.
    """
    out_dir = out_dir or new_shared_path(spark, "instance-sync")
    tables = {
        name: SnapshotTable(spark, f"{out_dir}/{name}", TABLE_SCHEMAS[name])
        for name in ("instance_catalog", "instance_mapping")
    }
    instances_df, mapping_df = (
        table.read(initial=read_table(spark, data_dir, name))
        for name, table in tables.items()
    )
    pairs_df = materialize(
        catalog.active_pairs(read_table(spark, data_dir, "points"), look_back, now)
    )
    merged_df = catalog.merge_instances(instances_df, pairs_df)
    run_concurrently(
        spark,
        partial(tables["instance_catalog"].replace, merged_df),
        partial(
            tables["instance_mapping"].replace,
            catalog.merge_mapping(mapping_df, pairs_df),
        ),
    )
    return merged_df


def apply_catalog_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which command, if any, deleted each node and instance; write remaining rows and unmatched deletes."""
    out_dir = out_dir or new_shared_path(spark, "catalog-deletes")
    commands_df = read_table(spark, data_dir, "admin_commands")
    report_dfs = []
    write_tasks = []
    for entity, name_col in catalog.NAME_COLUMNS.items():
        marked_df = catalog.mark_removed(
            read_table(spark, data_dir, f"{entity}_catalog"), commands_df, entity
        )
        remaining_df = marked_df.filter(F.isnull("removed_by")).drop("removed_by")
        unmatched_deletes_df = catalog.missed_deletes(marked_df, commands_df, entity)
        write_tasks.append(partial(save, remaining_df, f"{out_dir}/{entity}_catalog"))
        write_tasks.append(
            partial(save, unmatched_deletes_df, f"{out_dir}/missed_deletes/{entity}")
        )
        report_dfs.append(
            marked_df.select(
                F.lit(entity).alias("entity"),
                F.col(name_col).alias("entry_name"),
                "removed_by",
            )
        )
    run_concurrently(spark, *write_tasks)
    nodes_df, instances_df = report_dfs
    return nodes_df.unionByName(instances_df)


def latest_node_info(
    spark: SparkSession, data_dir: str, node: str = WILDCARD
) -> DataFrame:
    """Return each node's latest heartbeat as key-value string attributes, read directly from the points table."""
    return catalog.node_attributes(read_table(spark, data_dir, "points"), node)


def active_instance_pairs(
    spark: SparkSession, data_dir: str, look_back: str = "1m", now: DatetimeLike = AS_OF
) -> DataFrame:
    """List each node's instances in the lookback window, flagging the one a one-per-node mapping would retain."""
    pairs_df = catalog.active_pairs(
        read_table(spark, data_dir, "points"), look_back, now
    )
    return catalog.mark_last_instance(pairs_df).select(
        "node_ip", "instance", "last_time", "is_last"
    )


def measurement_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored host measurements and their field names, fleet-wide and per node."""
    return catalog.host_instances(read_table(spark, data_dir, "points"))


def application_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored counter instances, fleet-wide and per node."""
    return catalog.counter_instances(read_table(spark, data_dir, "points"))


def page_node_catalog(
    spark: SparkSession,
    data_dir: str,
    offset: int | None = None,
    page_size: int = catalog.PAGE_SIZE,
) -> DataFrame:
    """Paginate the node catalog in a stable order, or return only the page starting at `offset` if given."""
    nodes_df = read_table(spark, data_dir, "node_catalog")
    return (
        catalog.paginate_nodes(nodes_df, page_size)
        if offset is None
        else catalog.page(nodes_df, offset, page_size)
    )


def fleet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog nodes and their CPUs by operating system, release and platform, with all subtotals."""
    return catalog.summarize_inventory(read_table(spark, data_dir, "node_catalog"))


def mapping_drift_report(
    spark: SparkSession, data_dir: str, now: DatetimeLike = AS_OF
) -> DataFrame:
    """Compare the mapping, whose entries never expire, with the last day's points to flag stale and missing pairs."""
    return catalog.detect_mapping_drift(
        *read_tables(spark, data_dir, "instance_mapping", "points", "node_catalog"), now
    )
