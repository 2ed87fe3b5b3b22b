"""Deterministic k-means, independent of partitioning and row order.

MLlib samples initial centroids per partition and fits one run at a time. Here sampling is based on row hashes, and
multiple k-means++ runs share each pass over the data. Only centroids and their statistics are collected to the driver.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.maps import nested_literal

Centroids = list[list[float]]

# Floating-point sums vary in their last digits with row order; rounding keeps results reproducible.
_ROUNDING_DIGITS = 10
_CONVERGENCE_THRESHOLD = 0.005


class _RunState(NamedTuple):
    centres: Centroids
    previous: Centroids


class _IterationResult(NamedTuple):
    unused_clusters: int
    cost: float
    centres: Centroids
    means: Centroids
    moved_share: float


def fit_centroids(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    k: int,
    num_runs: int = 24,
) -> Centroids:
    """Return `k` centroids in ascending order, or fewer if there are fewer distinct feature vectors.

    Rows are identified by `keys`. Iteration stops when the best run converges: at most 0.5 percent of the rows
    changed cluster in its last iteration. Every reassignment lowers the cost, so convergence is guaranteed.
    """
    runs = [
        _RunState(centroids, centroids)
        for centroids in _init_centroids(df, keys, features, k, num_runs)
        if centroids
    ]
    if not runs:
        return []
    for iteration in count():
        results = _run_lloyd_iteration(df, features, runs)
        best = min(results)
        if iteration and best.moved_share <= _CONVERGENCE_THRESHOLD:
            return sorted(runs[results.index(best)].previous)
        runs = [_RunState(result.means, result.centres) for result in results]


def nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to each row."""
    if not centroids:
        return F.lit(0)
    distances = F.transform(
        nested_literal(centroids, "ARRAY<ARRAY<DOUBLE>>"),
        lambda centroid, index: F.struct(
            sum(
                (F.col(name) - centroid[axis]) ** 2
                for axis, name in enumerate(features)
            ).alias("distance"),
            index.alias("number"),
        ),
    )
    return F.array_min(distances)["number"]


def _init_centroids(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], k: int, num_runs: int
) -> list[Centroids]:
    """Initialize each run with k-means++, sampling rows in proportion to squared distance from the nearest centroid."""
    centroids_by_run: list[Centroids] = [[] for _ in range(num_runs)]
    for num_chosen in range(k):
        uniform = (
            F.shiftrightunsigned(F.xxhash64(*keys, "start_no", F.lit(num_chosen)), 12)
            + 0.5
        ) / 2**52
        samples = (
            _cross_join_runs(
                df, [_RunState(centroids, []) for centroids in centroids_by_run]
            )
            .withColumn(
                "weight",
                (
                    _nearest(features, "centres", num_chosen)["distance"]
                    if num_chosen
                    else F.lit(1.0)
                ),
            )
            .filter("weight > 0")
            .groupBy("start_no")
            .agg(
                *[
                    F.min_by(name, -F.log(uniform) / F.col("weight"))
                    for name in features
                ]
            )
            .collect()
        )
        if not samples:
            break
        for run_id, *centroid in samples:
            centroids_by_run[run_id].append(centroid)
    return centroids_by_run


def _run_lloyd_iteration(
    df: DataFrame, features: Sequence[str], runs: Sequence[_RunState]
) -> list[_IterationResult]:
    """Perform one Lloyd iteration for all runs, collecting at most k rows per run to the driver."""
    k = len(runs[0].centres)
    clusters = (
        _cross_join_runs(df, runs)
        .withColumns(
            {
                "now": _nearest(features, "centres", k),
                "before": _nearest(features, "previous", k),
            }
        )
        .groupBy("start_no", "now.number")
        .agg(
            F.count("*").alias("size"),
            F.sum("now.distance").alias("cost"),
            F.count_if(F.expr("now.number != before.number")).alias("moved"),
            F.array(
                *[F.round(F.avg(name), _ROUNDING_DIGITS) for name in features]
            ).alias("mean"),
        )
        .collect()
    )
    results = []
    for run_id, run in enumerate(runs):
        run_clusters = {
            cluster.number: cluster
            for cluster in sorted(clusters)
            if cluster.start_no == run_id
        }
        results.append(
            _IterationResult(
                unused_clusters=k - len(run_clusters),
                cost=float(
                    f"{sum(cluster.cost for cluster in run_clusters.values()):.{_ROUNDING_DIGITS}g}"
                ),
                centres=run.centres,
                means=[
                    run_clusters[index].mean if index in run_clusters else centroid
                    for index, centroid in enumerate(run.centres)
                ],
                moved_share=sum(cluster.moved for cluster in run_clusters.values())
                / sum(c.size for c in run_clusters.values()),
            )
        )
    return results


def _cross_join_runs(df: DataFrame, runs: Sequence[_RunState]) -> DataFrame:
    run_records = [
        {"start_no": run_id, **run._asdict()} for run_id, run in enumerate(runs)
    ]
    schema = "ARRAY<STRUCT<start_no INT, centres ARRAY<ARRAY<DOUBLE>>, previous ARRAY<ARRAY<DOUBLE>>>>"
    return df.select("*", F.inline(nested_literal(run_records, schema)))


def _nearest(features: Sequence[str], centroids_col: str, k: int) -> Column:
    """Return the nearest centroid's squared distance and index. The expression is unrolled to enable codegen."""

    def build_distance_sql(index: int) -> str:
        squared_diffs = [
            f"pow(`{name}` - {centroids_col}[{index}][{axis}], 2)"
            for axis, name in enumerate(features)
        ]
        return f"struct({' + '.join(squared_diffs)} AS distance, {index} AS number)"

    return F.expr(f"array_min(array({', '.join(map(build_distance_sql, range(k)))}))")
