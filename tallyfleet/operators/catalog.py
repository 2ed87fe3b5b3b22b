"""Derive, merge, list and prune the catalogues of nodes, counter instances and their mapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.clock import (
    DAY,
    DatetimeLike,
    subtract_seconds,
    timestamp_literal,
    format_iso_timestamp,
)
from tallyfleet.functions.maps import literal_map, merge_maps
from tallyfleet.functions.ranges import TimeRange
from tallyfleet.functions.text import all_non_empty, present, valid_regex_or_null
from tallyfleet.measurements import APPLICATION, HOST_KEY
from tallyfleet.operators.joins import spread_join
from tallyfleet.operators.keyed import latest
from tallyfleet.operators.ordered import with_global_row_number
from tallyfleet.operators.points import (
    WRITE_ORDER,
    filter_identified_counters,
    filter_heartbeats,
    filter_by_measurement,
    filter_recent,
    tag,
    filter_up_to,
)
from tallyfleet.operators.wildcards import (
    WILDCARD,
    matches_names,
    require_parameters,
    wildcard_join,
)
from tallyfleet.sources.folders import materialize
from tallyfleet.sources.schemas import NODE_ATTRIBUTES, NODE_COLUMNS

PAIR_KEY = ("instance", "node_ip")
PAGE_SIZE = 20

# The key column of each catalogue that supports delete commands.
NAME_COLUMNS = {"node": "node_ip", "instance": "instance"}


def find_nodes(nodes: DataFrame, ip: str = WILDCARD) -> DataFrame:
    """Return the node with the given IP address, or all nodes for the wildcard."""
    return nodes.filter(matches_names(node_ip=ip))


def find_instances(instances: DataFrame, instance: str = WILDCARD) -> DataFrame:
    """Return the instance with the given name, or all instances for the wildcard."""
    return instances.filter(matches_names(instance=instance))


def search_instances(
    instances: DataFrame, pattern: str, literal: bool = False
) -> DataFrame:
    """Search instance names by unanchored regex, or by substring if `literal`. An invalid regex matches nothing."""
    name = F.col("instance")
    return instances.filter(
        name.contains(pattern)
        if literal
        else F.regexp_like(name, valid_regex_or_null(F.lit(pattern)))
    )


def instances_on_node(mapping: DataFrame, ip: str) -> DataFrame:
    """Return the mapping rows for one IP address."""
    require_parameters(ip=ip)
    return mapping.filter(F.col("node_ip") == ip)


def nodes_of_instance(mapping: DataFrame, instance: str) -> DataFrame:
    """Return the mapping rows for one instance."""
    require_parameters(instance=instance)
    return mapping.filter(F.col("instance") == instance)


def to_node_rows(heartbeats: DataFrame, *extra_cols: str) -> DataFrame:
    """Project heartbeats to the node catalogue schema, followed by `extra_cols`."""
    return heartbeats.select(
        *HOST_KEY,
        *map(tag, NODE_ATTRIBUTES),
        format_iso_timestamp("ingest_time").alias("last_seen"),
        *extra_cols,
    )


def merge_nodes(nodes: DataFrame, points: DataFrame) -> DataFrame:
    """Upsert each node's latest heartbeat into the catalogue, recording the `action` taken on each row."""
    latest_heartbeats = latest(
        filter_heartbeats(points).select(*HOST_KEY, "tags", *WRITE_ORDER),
        ["node_ip"],
        WRITE_ORDER,
    )
    existing, incoming = (
        df.select("node_ip", F.struct(*NODE_COLUMNS[1:]).alias(name))
        for name, df in (("stored", nodes), ("heard", to_node_rows(latest_heartbeats)))
    )
    action = "CASE WHEN stored IS NULL THEN 'added' WHEN heard != stored THEN 'replaced' ELSE 'kept' END"
    merged = existing.join(incoming, "node_ip", "full").withColumn(
        "row", F.coalesce("heard", "stored")
    )
    return merged.selectExpr("node_ip", "row.*", f"{action} AS action")


def node_attributes(points: DataFrame, ip: str = WILDCARD) -> DataFrame:
    """Unpivot each node's latest heartbeat into attribute name-value rows. Tags override columns of the same name."""
    heartbeats = (
        filter_heartbeats(points)
        .filter(matches_names(node_ip=ip))
        .select(*HOST_KEY, "instance", "tags", *WRITE_ORDER)
    )
    column_attributes = literal_map(
        {
            **{name: F.col(name) for name in (*HOST_KEY, "instance")},
            "time": format_iso_timestamp("ingest_time", 6),
        }
    )
    attributes = merge_maps(column_attributes, F.coalesce("tags", F.create_map()))
    return (
        latest(heartbeats, ["node_ip"], WRITE_ORDER)
        .select(
            "node_ip", F.explode(attributes).alias("attribute_name", "attribute_value")
        )
        .filter(present("attribute_value"))
    )


def reported_pairs(points: DataFrame) -> DataFrame:
    """Return the distinct instance-node pairs in the counter points, with their latest ingest time as `last_time`."""
    return (
        filter_identified_counters(points)
        .groupBy(*PAIR_KEY)
        .agg(F.max("ingest_time").alias("last_time"))
    )


def active_pairs(points: DataFrame, lookback: str, now: DatetimeLike) -> DataFrame:
    """Return the pairs that reported within `lookback`, a time range such as 1m."""
    return reported_pairs(filter_recent(points, TimeRange.parse(lookback).seconds, now))


def mark_last_instance(pairs: DataFrame) -> DataFrame:
    """Add `is_last`, true for each node's maximum instance name: the one that a one-per-node mapping would keep."""
    max_instances = pairs.groupBy("node_ip").agg(F.max("instance").alias("greatest"))
    joined = spread_join(pairs, max_instances, ["node_ip"], by=["instance"])
    return joined.withColumn("is_last", F.expr("instance = greatest")).drop("greatest")


def to_mapping_rows(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Project pairs to the mapping schema, followed by `extra_cols`."""
    return pairs.select(
        F.concat_ws("@", *PAIR_KEY).alias("mapping_key"), *PAIR_KEY, *extra_cols
    )


def merge_mapping(mapping: DataFrame, pairs: DataFrame) -> DataFrame:
    """Append the pairs that are not yet in the mapping. `pairs` must be distinct."""
    return mapping.unionByName(
        to_mapping_rows(pairs.join(mapping, list(PAIR_KEY), "left_anti"))
    )


def merge_instances(instances: DataFrame, pairs: DataFrame) -> DataFrame:
    """Merge distinct active pairs into the catalogue, returning each instance's `action` and active node count."""
    action = "CASE WHEN NOT stored THEN 'added' WHEN node_count > 0 THEN 'refreshed' ELSE 'kept' END"
    return (
        instances.select("instance")
        .unionByName(pairs.select(*PAIR_KEY), allowMissingColumns=True)
        .groupBy("instance")
        .agg(
            F.bool_or(F.isnull("node_ip")).alias("stored"),
            F.count("node_ip").alias("node_count"),
        )
        .selectExpr("instance", f"{action} AS action", "node_count")
    )


def counter_instances(points: DataFrame) -> DataFrame:
    """Return the stored counter instances per node, and fleet-wide under node_ip "all"."""
    counters = filter_by_measurement(points, APPLICATION.name).filter(
        all_non_empty("instance")
    )
    return _with_fleet_rollup(counters.select("node_ip", "instance"))


def stored_measurements(points: DataFrame) -> DataFrame:
    """Return the distinct stored measurements, including custom ones."""
    return points.select("measurement").distinct()


def host_instances(points: DataFrame) -> DataFrame:
    """Return the sorted field names of every stored host measurement, per node and fleet-wide ("all")."""
    is_host_measurement = F.col("measurement") != APPLICATION.name
    host_instance = F.when(
        is_host_measurement & all_non_empty("instance"), F.col("instance")
    ).alias("instance")
    instance_lists = materialize(
        _with_fleet_rollup(points.select("node_ip", "measurement", host_instance))
        .groupBy("node_ip", "measurement")
        .agg(F.sort_array(F.collect_list("instance")).alias("instances"))
    )
    wildcard_measurements = stored_measurements(
        instance_lists.filter(is_host_measurement)
    ).withColumn("node_ip_scope", F.lit(WILDCARD))
    return (
        wildcard_join(
            wildcard_measurements,
            instance_lists.select("node_ip").distinct(),
            ["node_ip"],
        )
        .join(instance_lists, ["node_ip", "measurement"], "left")
        .select(
            "node_ip",
            "measurement",
            F.coalesce("instances", F.array()).alias("instances"),
        )
    )


def _with_fleet_rollup(df: DataFrame) -> DataFrame:
    """Emit each row under its own node_ip, if non-empty, and under "all", then deduplicate."""
    return (
        df.withColumn("node_ip", F.explode(F.array("node_ip", F.lit(WILDCARD))))
        .filter(all_non_empty("node_ip"))
        .distinct()
    )


def paginate_nodes(nodes: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return every node with its row number in node_ip order and the start offset of its page."""
    if page_size < 1:
        raise ValueError("a page holds at least one row")
    return with_global_row_number(nodes.select(*HOST_KEY), ["node_ip"]).select(
        *HOST_KEY,
        "row_no",
        (F.col("row_no") - F.col("row_no") % page_size).alias("page_begin"),
        "total_rows",
    )


def page(nodes: DataFrame, begin: int, number: int = PAGE_SIZE) -> DataFrame:
    """Return `number` full catalogue rows from offset `begin`. No single task has to hold all the preceding rows."""
    if begin < 0 or number < 1:
        raise ValueError("begin must not be negative and number must be positive")
    return (
        with_global_row_number(nodes, ["node_ip"])
        .filter(F.col("row_no").between(begin, begin + number - 1))
        .orderBy("row_no")
    )


def summarize_inventory(nodes: DataFrame) -> DataFrame:
    """Count nodes and CPUs over a cube of os, os_release and platform. A null dimension means "any"."""
    dimensions = ["os", "os_release", "platform"]
    cpus = F.when(
        F.col("ncpus").rlike(r"\A[0-9]{1,9}\z"), F.col("ncpus").try_cast("bigint")
    )
    filled_dimensions = [
        F.coalesce(F.nullif(name, F.lit("")), F.lit("unknown")).alias(name)
        for name in dimensions
    ]
    return (
        nodes.select(*filled_dimensions, cpus.alias("cpus"))
        .cube(*dimensions)
        .agg(
            F.count("*").alias("node_count"),
            F.zeroifnull(F.sum("cpus")).alias("cpu_total"),
            F.count_if(F.isnull("cpus")).alias("unreadable_count"),
        )
    )


def catalog_deletes(commands: DataFrame, entity: str) -> DataFrame:
    """Return the delete commands for the node or instance catalogue."""
    return commands.filter((F.col("op") == "delete") & (F.col("entity") == entity))


def mark_removed(catalog: DataFrame, commands: DataFrame, entity: str) -> DataFrame:
    """Add `removed_by`: the `seq` of the first delete that targets the row or "all", or null if there is none."""
    deletes = catalog_deletes(commands, entity)
    key_col = NAME_COLUMNS[entity]
    first_deletes = deletes.groupBy(F.col("target_name").alias(key_col)).agg(
        F.min("seq").alias("removed_by")
    )
    wildcard_delete_seq = (
        deletes.filter(F.col("target_name") == WILDCARD).agg(F.min("seq")).scalar()
    )
    return catalog.join(first_deletes, key_col, "left").withColumn(
        "removed_by", F.least("removed_by", wildcard_delete_seq)
    )


def missed_deletes(
    marked_catalog: DataFrame, commands: DataFrame, entity: str
) -> DataFrame:
    """Return the non-wildcard deletes that matched no row, because it never existed or was already deleted."""
    applied_deletes = marked_catalog.select(
        F.col(NAME_COLUMNS[entity]).alias("target_name"),
        F.col("removed_by").alias("seq"),
    )
    named_deletes = catalog_deletes(commands, entity).filter(
        ~F.col("target_name").eqNullSafe(WILDCARD)
    )
    return named_deletes.join(
        applied_deletes, ["seq", "target_name"], "left_anti"
    ).select("seq", "entity", "target_name")


def detect_mapping_drift(
    mapping: DataFrame, points: DataFrame, nodes: DataFrame, now: DatetimeLike
) -> DataFrame:
    """Classify each pair that is mapped, or was reported within the last day, as current, stale or unmapped."""
    is_active = (
        F.col("last_reported") > timestamp_literal(subtract_seconds(now, DAY))
    ).eqNullSafe(True)
    status = (
        F.when(~F.col("mapped"), "unmapped")
        .when(is_active, "current")
        .otherwise("stale")
    )
    pairs = (
        filter_identified_counters(filter_up_to(points, now))
        .select(*PAIR_KEY, "ingest_time")
        .unionByName(mapping.select(*PAIR_KEY), allowMissingColumns=True)
        .groupBy(*PAIR_KEY)
        .agg(
            F.max("ingest_time").alias("last_reported"),
            F.bool_or(F.isnull("ingest_time")).alias("mapped"),
        )
        .filter(F.col("mapped") | is_active)
    )
    joined = spread_join(
        pairs,
        nodes.selectExpr("node_ip", "true AS known"),
        ["node_ip"],
        by=["instance"],
        how="left",
    )
    return joined.select(
        *PAIR_KEY,
        "last_reported",
        status.alias("status"),
        F.isnotnull("known").alias("node_known"),
    )
