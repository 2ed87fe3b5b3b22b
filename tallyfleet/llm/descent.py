"""Split oversized blocks of shingle sets in Spark by descending their prefix tree one level at a time.

Texts assembled from common passages all start with frequent shingles, so they land in huge blocks even though few are
similar. Here, shingles that occur in exactly the same sets are grouped into one passage, and each set is represented as
a path of passages, rarest first. A node is a sequence of passages. It contains the sets for which that sequence could
be the entire overlap so far with a similar set, given the shingles they skipped. At every depth, two similar sets share
the node of their first common passages, and each level shrinks a block to the fraction of sets that share one more.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.llm.arrays import Ragged
from tallyfleet.llm.documents import Columns, map_texts
from tallyfleet.llm.shingles import ShingleOrder
from tallyfleet.llm.totals import with_group_totals
from tallyfleet.operators.joins import shuffle_join
from tallyfleet.sources.folders import materialize

MEMBER_COLUMNS = ("block", "block_weight", "vertex", "label", "row_key", "weight")


def split_blocks(
    members: DataFrame,
    texts: DataFrame,
    order: Broadcast[ShingleOrder],
    threshold_percent: int,
    part_weight: int,
) -> DataFrame:
    """Split blocks so that any two similar members (MEMBER_COLUMNS rows) with different labels still share a block.

    Joining a block replicates each member to as many tiles as the block has parts. The descent continues only while it
    reduces the total number of replicated rows, so the result never costs more to join than the input blocks.
    """
    n_parts = F.ceil(F.col("block_weight") / part_weight)
    vertices = materialize(members.select(*MEMBER_COLUMNS[2:]).distinct())
    paths = materialize(_paths(shuffle_join(vertices, texts, ["row_key"]), order))
    frontier = vertices.withColumns(
        dict.fromkeys(["block", "place", "shared", "smallest"], F.lit(0).cast("long"))
    )
    oversized, finished = members, []
    while n_replicas := _sum_column(oversized, n_parts):
        next_level = materialize(_descend_one_level(frontier, paths, threshold_percent))
        if _sum_column(next_level, n_parts) >= n_replicas:
            break
        finished.append(next_level.filter(n_parts == 1))
        frontier = oversized = next_level.filter(n_parts > 1)
    return reduce(
        DataFrame.union,
        [blocks.select(*MEMBER_COLUMNS) for blocks in (*finished, oversized)],
    )


def _sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _paths(texts: DataFrame, order: Broadcast[ShingleOrder]) -> DataFrame:
    """Return each vertex's set size and `path`: its ordered passages, each with a length and shingle offset (`before`).

    Every path ends in the same empty sentinel passage, so sets with no further overlap still share a next-level node.
    """

    def explode_sets(batch: pa.RecordBatch, text_bytes: Ragged) -> Columns:
        shingle_sets = order.value.sets(text_bytes)
        return batch["vertex"].to_numpy()[
            shingle_sets.owners()
        ], shingle_sets.values.view(np.int64)

    shingles = materialize(
        map_texts(
            texts.select("vertex", "text"), explode_sets, "vertex long, shingle long"
        )
    )
    aggs = {"holders": (F.sum, F.lit(1)), "passage": (F.bit_xor, F.xxhash64("vertex"))}
    passages = (
        with_group_totals(shingles, ["shingle"], "vertex", **aggs)
        .groupBy("vertex", *aggs)
        .count()
    )
    end_offset = F.sum("count").over(Window.partitionBy("vertex").orderBy(*aggs))
    length = F.col("count")
    steps = passages.select(
        "vertex",
        F.struct((end_offset - length).alias("before"), "passage", length).alias(
            "step"
        ),
    )
    size = F.sum("step.count")
    zero = F.lit(0).cast("long")
    sentinel = F.struct(
        size.alias("before"), zero.alias("passage"), zero.alias("count")
    )
    path = F.concat(F.sort_array(F.collect_list("step")), F.array(sentinel))
    return steps.groupBy("vertex").agg(size.alias("size"), path.alias("path"))


def _descend_one_level(
    frontier: DataFrame, paths: DataFrame, threshold_percent: int
) -> DataFrame:
    """Expand each frontier row to every passage it could share next, and prune nodes that cannot produce an edge."""
    size = F.col("size")

    def max_match_size(step: Column) -> Column:
        """Return the size of the largest set that can still be similar, given the shingles skipped before `step`."""
        return (
            F.floor(
                (100 + threshold_percent)
                * (size - step["before"] + F.col("shared"))
                / threshold_percent
            )
            - size
        )

    def is_candidate(index: Column) -> Column:
        max_size = max_match_size(F.col("path")[index])
        return (max_size >= F.col("smallest")) & (
            100 * max_size >= threshold_percent * size
        )

    last_index = F.size("path") - 1
    candidate_indices = F.filter(
        F.sequence(F.least("place", last_index), last_index), is_candidate
    )
    step = F.col("step")
    expanded = (
        shuffle_join(frontier.drop("size"), paths, ["vertex"])
        .withColumn(
            "step",
            F.explode(
                F.transform(
                    candidate_indices,
                    lambda i: F.col("path")[i].withField("place", i + 1),
                )
            ),
        )
        .select(
            *MEMBER_COLUMNS[2:],
            F.xxhash64("block", step["passage"]).alias("block"),
            "step.place",
            (F.col("shared") + step["count"]).alias("shared"),
            size,
            max_match_size(step).alias("reach"),
        )
    )
    aggs = {
        "smallest": (F.min, size),
        "furthest": (F.max, "reach"),
        "block_weight": (F.sum, "weight"),
    }
    aggs |= {"first_label": (F.min, "label"), "last_label": (F.max, "label")}
    nodes = with_group_totals(materialize(expanded), ["block"], "vertex", **aggs)
    return nodes.filter(
        "first_label != last_label AND reach >= smallest AND size <= furthest"
    )
