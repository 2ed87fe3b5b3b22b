"""Exact Jaccard similarity self-join of documents on their word shingles, using prefix trees.

Documents with identical shingle sets are deduplicated into one vertex. Prefix filtering groups candidate vertices into
blocks, and a prefix tree joins each block exactly. A block too large for one task is split into parts, which are
joined individually and then pairwise. When computing connected components, pairs of parts already connected by the
first step are skipped, so the cost stays linear for a large cluster of near-duplicates. Blocks with many unconnected
sets, typically caused by shared passages, are first split on deeper levels of the tree. The cost remains quadratic for
a large block that no deeper level can split.

Shingles are compared by 56-bit hashes. For two 1,000-word texts, the chance of a miscount is 1 in 10^11.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.llm.blocking import blocks, summarise_slices
from tallyfleet.llm.descent import MEMBER_COLUMNS, split_blocks
from tallyfleet.llm.documents import (
    Batches,
    Columns,
    filter_by_row_keys,
    map_batches,
    row_key,
    text_or_empty,
    iter_text_slices,
)
from tallyfleet.llm.prefix_tree import PrefixTree
from tallyfleet.llm.shingles import ShingleOrder
from tallyfleet.llm.totals import with_group_totals
from tallyfleet.operators.graph import connected_components
from tallyfleet.operators.joins import prefiltered, shuffle_join, spread_join
from tallyfleet.session import get_shuffle_partitions
from tallyfleet.sources.folders import materialize

# Fixed overhead added to each set's shingle count. It caps the sets per part, which bounds prefix tree memory.
_WEIGHT_OF_A_SET = 512
_ROWS_PER_BATCH = 2**14

# If a block's unconnected sets span more parts than this, it is worth splitting before the pairwise join.
_CROWDED_PARTS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`
    percent. The other two settings only affect performance: each part of a block holds about `part_weight` shingles,
    and shingle frequencies are counted in 2 ** cell_bits buckets.
    """

    shingle_words: int = 5
    percent: int = 80
    part_weight: int = 2**18
    cell_bits: int = 22

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, n_shingles, component_id, kept and row_key for each input row.

    component_id is the smallest doc_id in the connected component, and `kept` flags that document. A text shorter than
    one shingle counts as a single shingle. A text that is null or has no words has no shingles and forms its own
    component. Long texts are not truncated, duplicate rows get the same result, and component_id is null only if the
    component has no non-null id. Empty input returns no rows.
    """
    corpus = _CorpusStages(docs, config)
    linked = shuffle_join(
        corpus.components(), corpus.vertices.select("vertex", "first"), ["vertex"]
    )
    canonical = with_group_totals(
        linked, ["component"], "vertex", keeper=(F.min, "first")
    ).select("vertex", "keeper")
    canonical_by_digest = shuffle_join(corpus.vertices, canonical, ["vertex"], "left")
    canonical_by_digest = canonical_by_digest.select(
        "digest", F.coalesce("keeper", "first").alias("keeper")
    )
    canonical_key = F.when(F.col("size") > 0, F.col("keeper.row_key")).otherwise(
        F.col("row_key")
    )
    return spread_join(
        corpus.documents, canonical_by_digest, ["digest"], by=["row_key"]
    ).select(
        "row_key.doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest doc_id in each near-duplicate cluster, preserving all columns."""
    return filter_by_row_keys(docs, find_near_duplicates(docs, config).filter("kept"))


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of document classes.

    A class contains the documents with identical shingle sets and is identified by its smallest doc_id. Returns the
    class membership (doc_id, class_id, n_shingles) and the distinct pairs (left_id, right_id, n_shared, n_united).
    Documents without shingles belong to no class. A cluster of n distinct near-duplicates produces about n^2 / 2 pairs,
    so prefer `find_near_duplicates` unless you need the pairs themselves.
    """
    corpus = _CorpusStages(docs, config)
    classes = corpus.vertices.filter("size > 0").selectExpr(
        "vertex", "digest", "first.row_key.doc_id AS class_id"
    )
    pairs = corpus.pairs()
    for side, other in ("ab", "ba"):
        pairs = spread_join(
            pairs,
            classes.selectExpr(f"vertex AS {side}", f"class_id AS {side}_id"),
            [side],
            [other],
        )
    membership = spread_join(
        corpus.documents, classes, ["digest"], by=["row_key"], how="left"
    )
    return (
        membership.selectExpr(
            "row_key.doc_id", "class_id", "bigint(size) AS n_shingles"
        ),
        pairs.selectExpr(
            "least(a_id, b_id) AS left_id",
            "greatest(a_id, b_id) AS right_id",
            "n_shared",
            "n_united",
        ),
    )


class _CorpusStages:
    """Materialized stages shared by all results: documents, distinct shingle sets, blocks and block members' texts."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        rows = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
        order = ShingleOrder.count(rows, config.shingle_words, config.cell_bits)
        self._similarity = config
        self._order = docs.sparkSession.sparkContext.broadcast(order)
        slices = summarise_slices(rows, self._order, config.percent)

        self.documents = slices.select(F.inline("documents"))
        first_doc = F.min(
            F.struct(F.isnull("row_key.doc_id").alias("unnamed"), "row_key")
        )
        distinct_sets = self.documents.groupBy("digest", "set_key", "size").agg(
            first_doc.alias("first")
        )
        self.vertices = materialize(
            distinct_sets.withColumn("vertex", F.monotonically_increasing_id())
        )

        members = blocks(slices).join(self.vertices.hint("merge"), "set_key")
        members = members.selectExpr(
            "block",
            "vertex",
            "first.row_key",
            "set_key = block AS leads",
            f"size + {_WEIGHT_OF_A_SET} AS weight",
        )
        weighted_members = with_group_totals(
            members, ["block"], "vertex", block_weight=(F.sum, "weight")
        )
        self._members = materialize(weighted_members).withColumn(
            "label", F.col("vertex")
        )

        # Shuffle texts rather than shingles to the prefix tree tasks, because texts are smaller.
        self._texts = materialize(prefiltered(rows, self._members, ["row_key"]))

    def components(self) -> DataFrame:
        """Return the connected `component` of every `vertex` that has at least one edge."""
        n_parts = self._n_parts("block_weight")
        # Replicate the block leader to every part, which usually connects all parts of a near-duplicate cluster.
        parts = F.when(F.col("leads"), F.sequence(F.lit(0), n_parts - 1)).otherwise(
            F.array(_hash_partition_id(n_parts))
        )
        tiles = self._members.withColumn("part", F.explode(parts)).withColumn(
            "tile", F.xxhash64("block", "part")
        )
        within_parts = self._connect(tiles)

        multipart = materialize(
            _relabel(self._members.filter(n_parts > 1), within_parts)
        )
        multipart = self._with_settled(multipart)
        is_oversized = F.col("open_parts") > _CROWDED_PARTS
        if not (oversized := multipart.filter(is_oversized)).isEmpty():
            percent = self._similarity.percent
            part_weight = self._similarity.part_weight
            sub_blocks = split_blocks(
                oversized, self._texts_of(oversized), self._order, percent, part_weight
            )
            multipart = multipart.filter(~is_oversized).unionByName(
                self._with_settled(sub_blocks)
            )
        pair_tiles = materialize(self._paired_parts(multipart))
        if pair_tiles.isEmpty():
            return within_parts
        across_parts = self._connect(pair_tiles)
        merged = _relabel(
            within_parts.toDF("vertex", "label"), across_parts
        ).selectExpr("vertex", "label AS component")
        return materialize(
            merged.unionByName(across_parts.join(within_parts, "vertex", "left_anti"))
        )

    def pairs(self) -> DataFrame:
        """Return the distinct pairs of similar vertices as (a, b, n_shared, n_united)."""

        def emit_pairs(
            tree: PrefixTree, vertices: np.ndarray, sizes: np.ndarray
        ) -> Iterator[np.ndarray]:
            for idx, matches, overlap in tree.pairs():
                ends = vertices[idx], vertices[matches]
                yield np.stack(
                    [
                        np.minimum(*ends),
                        np.maximum(*ends),
                        overlap,
                        sizes[idx] + sizes[matches] - overlap,
                    ]
                )

        tiles = self._paired_parts(self._members.withColumn("settled", F.lit(False)))
        return self._join_tiles(
            tiles, emit_pairs, "a long, b long, n_shared long, n_united long"
        ).distinct()

    def _n_parts(self, weight_col: str) -> Column:
        return F.ceil(F.col(weight_col) / self._similarity.part_weight)

    def _with_settled(self, members: DataFrame) -> DataFrame:
        """Flag members that have the highest-weight label of a multi-part block as `settled`.

        `open_parts` is the number of parts needed for the members with other labels.
        """
        label_weights = members.groupBy("block", "label").agg(
            F.sum("weight").alias("weight")
        )
        dominant_labels = label_weights.groupBy("block").agg(
            F.max(F.struct("weight", "label")).alias("main")
        )
        joined = spread_join(members, dominant_labels, ["block"], by=["vertex"])
        is_settled = F.expr("label = main.label") & (self._n_parts("block_weight") > 1)
        flagged = joined.withColumns(
            {"settled": is_settled, "others": F.expr("block_weight - main.weight")}
        )
        return materialize(
            flagged.select(
                *MEMBER_COLUMNS, "settled", self._n_parts("others").alias("open_parts")
            )
        )

    def _texts_of(self, members: DataFrame) -> DataFrame:
        return prefiltered(self._texts, members, ["row_key"]).dropDuplicates(
            ["row_key"]
        )

    def _paired_parts(self, members: DataFrame) -> DataFrame:
        """Assign members to one tile per pair of parts in their block, skipping pairs where both are `settled`."""
        weight = F.col("weight")
        is_settled = F.col("settled")
        members = with_group_totals(
            members,
            ["block"],
            "vertex",
            open_weight=(F.sum, F.when(~is_settled, weight)),
        )
        members = members.filter("open_weight > 0").withColumn(
            "settled_weight", F.expr("block_weight - open_weight")
        )
        n_open = self._n_parts("open_weight")
        n_settled = self._n_parts("settled_weight")
        own_part = F.when(is_settled, n_open + _hash_partition_id(n_settled)).otherwise(
            _hash_partition_id(n_open)
        )
        other_parts = F.sequence(
            F.lit(0), F.when(is_settled, n_open).otherwise(n_open + n_settled) - 1
        )
        tile = F.xxhash64(
            "block", F.least(own_part, "other"), F.greatest(own_part, "other")
        )
        return members.withColumn("other", F.explode(other_parts)).select(
            tile.alias("tile"), "row_key", "label"
        )

    def _connect(self, tiles: DataFrame) -> DataFrame:
        """Self-join each tile, emitting one edge per merged label, and compute the connected components."""

        def emit_edges(
            tree: PrefixTree, labels: np.ndarray, _: np.ndarray
        ) -> list[np.ndarray]:
            merged_labels = tree.connect(labels)
            return [np.stack([labels, merged_labels])[:, labels != merged_labels]]

        return materialize(
            connected_components(self._join_tiles(tiles, emit_edges, "a long, b long"))
        )

    def _join_tiles(
        self, tiles: DataFrame, emit: Callable[..., Iterable[np.ndarray]], schema: str
    ) -> DataFrame:
        """Build each tile's prefix tree in turn and call `emit(tree, labels, set_sizes)` to get the output columns."""
        order = self._order
        percent = self._similarity.percent

        def join_partition(batches: Batches) -> Iterator[Columns]:
            rows = (
                row
                for batch, texts in iter_text_slices(batches)
                for row in zip(
                    batch["tile"].to_pylist(),
                    batch["label"].to_pylist(),
                    order.value.sets(texts).rows(),
                )
            )
            pending, n_pending = [], 0
            for _, tile_rows in groupby(rows, itemgetter(0)):
                _, labels, sets = zip(*tile_rows)
                for columns in emit(
                    PrefixTree(sets, percent),
                    np.array(labels),
                    np.array(list(map(len, sets))),
                ):
                    pending.append(columns)
                    if (
                        n_pending := n_pending + 1 + columns.shape[1]
                    ) >= _ROWS_PER_BATCH:
                        yield np.hstack(pending)
                        pending, n_pending = [], 0
            if pending:
                yield np.hstack(pending)

        tile_texts = tiles.join(self._texts_of(tiles).hint("merge"), "row_key").select(
            "tile", "label", "text"
        )
        by_tile = tile_texts.repartition(
            get_shuffle_partitions(tiles), "tile"
        ).sortWithinPartitions("tile")
        return map_batches(by_tile, join_partition, schema)


def _hash_partition_id(n_parts: Column) -> Column:
    return F.pmod(F.xxhash64("block", "row_key"), n_parts)


def _relabel(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each `label` with its component, leaving unmatched labels unchanged."""
    joined = spread_join(
        rows, components.toDF("label", "united"), ["label"], by=["vertex"], how="left"
    )
    return joined.withColumn("label", F.coalesce("united", "label")).drop("united")
