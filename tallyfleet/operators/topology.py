"""Graph operations on the fleet, where nodes are connected by the counter instances they share.

Nodes that share an instance are never linked pairwise, so the graph has no more edges than the mapping has rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.clock import DAY, DatetimeLike
from tallyfleet.operators.graph import connected_components, find_nearest_sources
from tallyfleet.operators.health import SILENCE_SECONDS, get_last_heartbeats
from tallyfleet.operators.joins import salted_join, spread_join
from tallyfleet.sources.folders import materialize


def find_deployments(mapping: DataFrame) -> DataFrame:
    """Assign each node to its connected component, identified by the component's minimum node_ip."""
    anchors = mapping.groupBy("instance").agg(F.min("node_ip").alias("anchor"))
    edges = materialize(
        spread_join(mapping, anchors, ["instance"], by=["node_ip"])
        .groupBy("node_ip", "anchor")
        .count()
    )
    components = connected_components(edges.selectExpr("node_ip AS a", "anchor AS b"))
    nodes = materialize(
        edges.groupBy("node_ip")
        .agg(F.expr("sum(if(node_ip = anchor, count, 0))").alias("anchored"))
        .join(components.withColumnRenamed("vertex", "node_ip"), "node_ip", "left")
        .withColumn("component", F.coalesce("component", "node_ip"))
    )
    component_stats = nodes.groupBy("component").agg(
        F.min("node_ip").alias("group_ip"),
        F.count("*").alias("node_count"),
        F.sum("anchored").alias("instance_count"),
    )
    joined = spread_join(nodes, component_stats, ["component"], by=["node_ip"])
    return joined.select("node_ip", "group_ip", "node_count", "instance_count")


def compute_outage_spread(
    mapping: DataFrame, points: DataFrame, now: DatetimeLike
) -> DataFrame:
    """Compute each node's hop count from the nearest node whose heartbeats stopped within the last day.

    Replicas (nodes with identical instance sets) are equidistant from all other vertices, as are instances with identical
    node sets. The search uses one representative per group, which shrinks graphs with heavily replicated tiers.
    """
    silent_nodes = get_last_heartbeats(points, now).filter(
        F.col("silent_seconds").between(SILENCE_SECONDS, DAY - 1)
    )
    node_status = _hash_neighbor_sets(mapping, "node_ip", "instance").join(
        silent_nodes, "node_ip", "left"
    )
    nodes = _with_representative(
        node_status.select(
            "node_ip", "neighbours", F.isnotnull("silent_seconds").alias("is_silent")
        )
    )
    representative_nodes = nodes.filter("node_ip = delegate")
    representative_instances = _with_representative(
        _hash_neighbor_sets(mapping, "instance", "node_ip")
    ).filter("instance = delegate")
    reduced_mapping = salted_join(
        mapping, representative_nodes.select("node_ip"), ["node_ip"], by=["instance"]
    )
    reduced_mapping = salted_join(
        reduced_mapping,
        representative_instances.select("instance"),
        ["instance"],
        by=["node_ip"],
    )

    edges = reduced_mapping.selectExpr(
        "'node ' || node_ip AS a", "'instance ' || instance AS b"
    )
    nearest_sources = find_nearest_sources(
        edges,
        representative_nodes.filter("is_silent").selectExpr(
            "'node ' || node_ip AS vertex"
        ),
    )
    node_vertices = nodes.withColumn("vertex", F.expr("'node ' || delegate"))
    source_ip = F.when(F.col("is_silent"), F.col("node_ip")).otherwise(
        F.substr("source", F.lit(len("node ") + 1))
    )
    return spread_join(
        node_vertices, nearest_sources, ["vertex"], by=["node_ip"], how="left"
    ).select(
        "node_ip",
        F.shiftright("distance", 1).alias("hops"),
        source_ip.alias("source_ip"),
    )


def _hash_neighbor_sets(
    mapping: DataFrame, vertex_col: str, neighbor_col: str
) -> DataFrame:
    """Fingerprint each vertex's neighbor set as `neighbours`: two independent XORs of hashes, whatever the set's size."""
    hash_aggs = [F.bit_xor(F.xxhash64(F.lit(seed), neighbor_col)) for seed in (1, 2)]
    return (
        mapping.select(vertex_col, neighbor_col)
        .distinct()
        .groupBy(vertex_col)
        .agg(F.struct(*hash_aggs).alias("neighbours"))
    )


def _with_representative(df: DataFrame) -> DataFrame:
    """Add `delegate`, the minimum value of the first column among rows that match on all other columns."""
    id_col, *group_cols = df.columns
    return materialize(
        spread_join(
            df,
            df.groupBy(*group_cols).agg(F.min(id_col).alias("delegate")),
            group_cols,
            by=[id_col],
        )
    )
