"""Connected components and multi-source shortest paths on an undirected graph given as edges (a, b).

Both algorithms checkpoint each iteration to shared storage, so losing an executor costs at most one iteration.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.operators.joins import salted_join, shuffle_join, spread_join
from tallyfleet.session import run_concurrently
from tallyfleet.sources.folders import materialize

_STEPS_PER_PASS = 2

# Maximum shortcuts of a given length per vertex; a vertex over the limit gets none of that length.
_MOST_SHORTCUTS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `vertex` with its `component`, identified by one of the component's vertices.

    Each iteration contracts neighbourhoods and shrinks the graph by a constant factor on average, so even a long
    chain converges in a logarithmic number of iterations.
    """
    merge_history = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        merges = materialize(_compute_merge_targets(edges, seed=len(merge_history)))
        merge_history.append(merges)
        relabelled = edges.join(merges.toDF("a", "new_a"), "a").join(
            merges.toDF("b", "new_b"), "b"
        )
        edges = materialize(
            _normalize_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))
        )
    labels = merge_history.pop() if merge_history else edges
    for merges in reversed(merge_history):
        labels = _compose_vertex_maps(merges, labels)
    return labels.toDF("vertex", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compute_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to a nearby vertex of low random rank. A two-hop lookahead contracts a hub in one iteration."""

    def rank_key(vertex_col: str) -> Column:
        return F.struct(
            F.xxhash64(vertex_col, F.lit(seed)).alias("rank"),
            F.col(vertex_col).alias("name"),
        )

    min_neighbours = (
        edges.selectExpr("stack(2, a, b, b, a) AS (vertex, neighbour)")
        .groupBy("vertex")
        .agg(F.min(rank_key("neighbour"))["name"].alias("target"))
    )
    merges = spread_join(
        min_neighbours,
        min_neighbours.toDF("target", "beyond"),
        ["target"],
        by=["vertex"],
    ).select(
        "vertex",
        F.least(rank_key("target"), rank_key("beyond"))["name"].alias("target"),
    )
    return _compose_vertex_maps(merges, merges)


def _compose_vertex_maps(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two vertex-to-target maps, applying `first` and then `second`."""
    joined = spread_join(
        first, second.toDF("target", "beyond"), ["target"], by=["vertex"], how="left"
    )
    return joined.selectExpr("vertex", "coalesce(beyond, target) AS target")


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `vertex` with its nearest `source` and `distance` in hops; ties go to the smallest source.

    `sources` must have a `vertex` column. Improved labels are propagated until convergence, both along edges and,
    where the graph is sparse, along shortcut edges that double in length each iteration. Every shortcut represents
    a real path, so distances stay exact, and a chain converges in a logarithmic number of iterations.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (vertex, next)"
    ).distinct()
    moves = longest = materialize(symmetric_edges.withColumn("length", F.lit(1)))
    labels = sources.selectExpr(
        "vertex", "0 AS distance", "vertex AS source", "true AS improved"
    )
    while True:
        for _ in range(_STEPS_PER_PASS):
            labels = _relaxed(labels, moves)
        labels, longest = run_concurrently(
            edges.sparkSession,
            partial(materialize, labels),
            partial(_double_shortcuts, longest, moves),
        )
        if labels.filter("improved").isEmpty():
            return labels.drop("improved")
        moves = moves if longest is None else moves.unionByName(longest)


def _relaxed(labels: DataFrame, moves: DataFrame) -> DataFrame:
    """Run one edge relaxation step: each vertex keeps the minimum of its current label and incoming candidates."""
    candidates = salted_join(
        moves, labels.filter("improved"), ["vertex"], by=["next"]
    ).selectExpr(
        "next AS vertex", "distance + length AS distance", "source", "improved"
    )
    current = labels.withColumn("improved", F.lit(False))
    best = F.min(F.struct("distance", "source", "improved"))
    return (
        current.unionByName(candidates)
        .groupBy("vertex")
        .agg(best.alias("best"))
        .select("vertex", "best.*")
    )


def _double_shortcuts(longest: DataFrame | None, moves: DataFrame) -> DataFrame | None:
    """Join consecutive pairs of `longest` edges into shortcuts, excluding endpoint pairs already in `moves`.

    Return None when there are no new shortcuts.
    """
    if longest is None:
        return None
    sparse = _filter_low_degree_vertices(longest)
    joined = shuffle_join(
        sparse.toDF("vertex", "middle", "length"),
        sparse.toDF("middle", "next", "more"),
        ["middle"],
    )
    paths = (
        joined.filter("vertex != next")
        .selectExpr("vertex", "next", "length + more AS length")
        .distinct()
    )
    shortcuts = materialize(
        _filter_low_degree_vertices(
            shuffle_join(paths, moves, ["vertex", "next"], "left_anti")
        )
    )
    return None if shortcuts.isEmpty() else shortcuts


def _filter_low_degree_vertices(moves: DataFrame) -> DataFrame:
    """Keep the outgoing edges of low-degree vertices. The rank limit prunes a hub's edges before the shuffle."""
    window = Window.partitionBy("vertex")
    ranked = moves.withColumn(
        "rank", F.row_number().over(window.orderBy("next"))
    ).filter(f"rank <= {_MOST_SHORTCUTS + 1}")
    return (
        ranked.withColumn("rank", F.max("rank").over(window))
        .filter(f"rank <= {_MOST_SHORTCUTS}")
        .drop("rank")
    )
