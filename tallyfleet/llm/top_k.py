"""Exact top-k search by integer inner product, with the three-phase uniform threshold method.

The components are split into m slices. Each slice gives a query one list of partial scores over the candidates,
and a candidate's score is the sum of its m entries.

1. The heads of all local lists are gathered. The k-th best score among them is a safe cutoff. The entries just
   below the heads add up to the most that any other candidate of those lists can score.
2. The cutoff goes back to the lists where that sum reaches it. A candidate that does has an entry of at least
   cutoff / m, so the entries from that uniform threshold up suffice. Those whose best sum falls short are dropped.
3. The missing entries of the others are looked up, and the exact scores decide.

Queries and candidates meet in tiles of bounded size, and one row per query leaves a tile. The cutoffs travel with the
queries, so nothing is collected. They rise with the number of candidates, so that ever fewer lists are visited twice.
Only the candidates of those lists are shuffled again.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfleet.llm.arrays import Ragged, ragged_arange
from tallyfleet.llm.documents import add_package_to_worker_path
from tallyfleet.operators.joins import prefiltered, shuffle_join
from tallyfleet.session import get_shuffle_partitions
from tallyfleet.sources.folders import materialize

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_QUERIES_AT_ONCE = 64

# What a tile tells a query: its best candidates, and the most that one which it has not looked at can score.
_REPORT = pa.schema(
    {
        "query_id": pa.int64(),
        "tile_column": pa.int32(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.int64()),
        "best_unseen": pa.int64(),
    }
)

# From a query's m lists and its cutoff, to the places of the candidates to resolve and the report's best_unseen.
_Phase = Callable[[np.ndarray, int | None], tuple[np.ndarray, int | None]]


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256,
    n_lists: int = 2,
    head_length: int = 64,
    tile: tuple[int, int] = (4096, 4096),
    saturate: bool = False,
) -> DataFrame:
    """Each query's `k` best candidates: query_id, rank from 1, vec_id and score. Ties go to the smaller vec_id.

    Both inputs have vec_id and `embedding`. A component x counts as floor(scale * x). A query never meets the
    candidate with its own id, and gets all others if there are fewer than k. The other settings change only the cost:
    longer heads leave less to the second phase, and a task holds about `tile` queries and candidates at a time.

    Rows with a null id, a null vector or a null or non-finite component take no part, and repeated rows count once.
    A shorter vector is padded with zeros. Without queries or candidates there are no rows. A score in the result that
    reaches a limit of 64 bits is an error, since its rank is unknown; with `saturate`, it counts as that limit.
    """
    if k < 1 or n_lists < 1:
        raise ValueError("k and n_lists must be positive")
    add_package_to_worker_path(queries.sparkSession)
    queries = _filter_valid_vectors(queries, scale).toDF("query_id", "query")
    candidates = _filter_valid_vectors(candidates, scale).toDF(
        "candidate_id", "candidate"
    )
    n_columns = _n_blocks(candidates.count(), tile[1])
    candidates = candidates.withColumn(
        "tile_column", _hash_block_id(n_columns, "candidate_id")
    )
    # One more than k, since the query's own row may be in the head.
    search = _TileSearch(k, scale, n_lists, max(head_length, k + 1))

    def visit(
        phase: _Phase, visits: DataFrame, offered: DataFrame, most_per_column: int
    ) -> DataFrame:
        n_rows = _n_blocks(most_per_column, tile[0])
        asking = visits.withColumn("tile_row", _hash_block_id(n_rows, "query_id"))
        tiles = _group_by_tile(asking).cogroup(
            _group_by_tile(offered.withColumn("tile_row", _explode_block_ids(n_rows)))
        )
        return tiles.applyInArrow(
            lambda left, right: search.report(phase, left, right),
            from_arrow_schema(_REPORT),
        )

    everywhere = queries.withColumns(
        {
            "tile_column": _explode_block_ids(n_columns),
            "cutoff": F.lit(None).cast("long"),
        }
    )
    heads = materialize(
        visit(search.list_heads, everywhere, candidates, queries.count())
    )
    leaders = materialize(_best(_entries(heads), k))

    cutoffs = leaders.where(F.col("rank") == k).selectExpr(
        "query_id", "score AS cutoff"
    )
    unsettled = shuffle_join(heads, cutoffs, ["query_id"]).where(
        "best_unseen >= cutoff"
    )
    unsettled = materialize(unsettled.select("query_id", "tile_column", "cutoff"))
    (busiest,) = (
        unsettled.groupBy("tile_column")
        .count()
        .agg(F.zeroifnull(F.max("count")))
        .first()
    )
    revisited = prefiltered(candidates, unsettled, ["tile_column"])
    rivals = visit(
        _select_above_threshold,
        shuffle_join(unsettled, queries, ["query_id"]),
        revisited,
        busiest,
    )
    best = _best(leaders.drop("rank").unionByName(_entries(rivals)), k)
    return best if saturate else _assert_no_saturation(best)


@dataclass(frozen=True)
class _TileSearch:
    """The work inside a tile."""

    k: int
    scale: float
    n_lists: int
    head_length: int

    def list_heads(self, lists: np.ndarray, _: None) -> tuple[np.ndarray, int | None]:
        """Phase one: the candidates with one of the highest entries of any list, and the most that another scores."""
        below = lists.shape[1] - self.head_length - 1
        if below < 0:
            return np.arange(lists.shape[1]), None
        places = np.argpartition(lists, below, axis=1)
        best_unseen = int(np.take_along_axis(lists, places[:, [below]], axis=1).sum())
        return np.unique(places[:, below + 1 :]), min(
            max(best_unseen, _LOWEST), _HIGHEST
        )

    def report(self, phase: _Phase, asking: pa.Table, offered: pa.Table) -> pa.Table:
        """For each query, the best k of the candidates that the phase picks, with their scores resolved exactly."""
        if not (len(asking) and len(offered)):
            return _REPORT.empty_table()
        query_ids, queries = _deduplicate_and_quantise(
            asking["query_id"], asking["query"], self.scale
        )
        ids, candidates = _deduplicate_and_quantise(
            offered["candidate_id"], offered["candidate"], self.scale
        )
        cutoffs = dict(
            zip(asking["query_id"].to_pylist(), asking["cutoff"].to_pylist())
        )
        tile_column = offered["tile_column"][0].as_py()
        reports = []
        for query_id, lists in zip(
            query_ids.tolist(), _partial_scores(queries, candidates, self.n_lists)
        ):
            picked, best_unseen = phase(lists, cutoffs[query_id])
            picked = picked[ids[picked] != query_id]
            scores = (
                lists[:, picked].sum(axis=0).clip(_LOWEST, _HIGHEST).astype(np.int64)
            )
            top = np.argsort(~scores, kind="stable")[: self.k]
            reports.append(
                (query_id, tile_column, ids[picked[top]], scores[top], best_unseen)
            )
        return pa.table(list(map(list, zip(*reports))), schema=_REPORT)


def _entries(reports: DataFrame) -> DataFrame:
    return reports.select("query_id", F.inline(F.arrays_zip("vec_id", "score")))


def _best(entries: DataFrame, k: int) -> DataFrame:
    """The first k distinct entries of each query. The limit on the rank trims them before they are shuffled."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        entries.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
        .distinct()
    )


def _assert_no_saturation(best: DataFrame) -> DataFrame:
    complaint = F.format_string(
        "a score of query %d does not fit into 64 bits; use a smaller scale", "query_id"
    )
    return best.where(
        F.assert_true(~F.col("score").isin(_LOWEST, _HIGHEST), complaint).isNull()
    )


def _filter_valid_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    finite = F.forall("embedding", lambda x: F.abs(x.cast("double") * scale) < math.inf)
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & finite
    )


def _group_by_tile(rows: DataFrame):
    return rows.repartition(
        get_shuffle_partitions(rows), "tile_row", "tile_column"
    ).groupBy("tile_row", "tile_column")


def _n_blocks(n_rows: int, rows_per_block: int) -> int:
    return max(1, math.ceil(n_rows / rows_per_block))


def _hash_block_id(n_blocks: int, id_column: str) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _select_above_threshold(lists: np.ndarray, cutoff: int) -> tuple[np.ndarray, None]:
    """Phase two: all candidates that may reach the cutoff, judging by their entries at the threshold or above."""
    if cutoff == _LOWEST:
        return np.arange(lists.shape[1]), None
    threshold = -(-cutoff // len(lists))
    seen = np.flatnonzero((lists >= threshold).any(axis=0))
    surplus = (np.maximum(lists[:, seen], threshold - 1) - threshold).sum(axis=0)
    return seen[surplus >= cutoff - threshold * len(lists)], None


def _deduplicate_and_quantise(
    ids: pa.ChunkedArray, vectors: pa.ChunkedArray, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in order, and their vectors as whole numbers. Of several for one id, the least counts."""
    components = Ragged.of_lists(vectors.combine_chunks())
    matrix = np.zeros((len(ids), components.lengths().max()))
    matrix[components.owners(), ragged_arange(components.lengths())] = np.floor(
        scale * components.values.astype(float)
    )
    distinct, rows = np.unique(ids.to_numpy(), return_index=True)
    if len(distinct) < len(ids):
        order = np.lexsort([*matrix.T[::-1], ids.to_numpy()])
        rows = order[np.searchsorted(ids.to_numpy()[order], distinct)]
    return distinct, matrix[rows]


def _partial_scores(
    queries: np.ndarray, candidates: np.ndarray, n_lists: int
) -> Iterator[np.ndarray]:
    """For each query, its exact lists as a matrix of slices by candidates."""
    width = min(queries.shape[1], candidates.shape[1])
    largest = (
        width
        * int(np.abs(queries).max(initial=0))
        * int(np.abs(candidates).max(initial=0))
    )
    # Doubles multiply fastest and are exact below 2^53; Python's integers are exact always.
    whole = np.int64 if largest < 2**62 else object
    if largest >= 2**53:
        queries, candidates = (
            np.frompyfunc(int, 1, 1)(side).astype(whole)
            for side in (queries, candidates)
        )
    slices = [
        slice(width * part // n_lists, width * (part + 1) // n_lists)
        for part in range(n_lists)
    ]
    for first in range(0, len(queries), _QUERIES_AT_ONCE):
        some = queries[first : first + _QUERIES_AT_ONCE]
        yield from np.stack(
            [some[:, part] @ candidates[:, part].T for part in slices], axis=1
        ).astype(whole)
