"""Bin-pack tokenised documents into as few fixed-capacity sequences as possible, splitting only oversized documents.

Pieces are distributed round-robin into bounded-size pools with similar length distributions. Each pool is packed by an
island-model grouping genetic algorithm: every island is a Spark group, and after each epoch its best packing migrates
to the next island. The least-filled sequence of each pool is then repacked with those of the other pools, so pooling
wastes almost no capacity. Packing uses only the piece lengths; texts are never shuffled.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.llm.arrays import Ragged, ragged_arange, lengths_to_offsets
from tallyfleet.llm.documents import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    select_texts,
)
from tallyfleet.llm.grouping_ga import GeneticPacker
from tallyfleet.llm.token_cache import cached_tokenizer
from tallyfleet.llm.totals import running_total
from tallyfleet.session import get_shuffle_partitions
from tallyfleet.sources.folders import materialize

_SORT_COLUMNS = ("length", "doc_id", "piece", "ids_crc32", "item")


@dataclass(frozen=True)
class IslandConfig:
    """Island model settings: `count` islands per pool of `pool_size` pieces, each run for `generations` per epoch."""

    pool_size: int = 4096
    count: int = 3
    population: int = 3
    epochs: int = 2
    generations: int = 16
    seed: int = 0

    def __post_init__(self):
        if min(self.pool_size, self.count, self.population, self.epochs) < 1:
            raise ValueError("pool_size, count, population and epochs must be positive")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    islands: IslandConfig = IslandConfig(),
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset, and `ids` if `with_ids`.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than `capacity` are split,
    into full pieces and a remainder; start is the piece's token offset in its document. Ids are little-endian unsigned
    32-bit integers. Pieces are contiguous from offset 0 within a sequence, but sequence ids are not consecutive. The
    result does not depend on the input partitioning.

    A null or empty text yields a one-token piece, duplicate rows are packed separately, and null doc_ids pass through.
    Empty input returns no rows.
    """
    pieces = _split_into_pieces(docs, tokenizer_path, capacity, end_id, with_ids)
    items = materialize(pieces.withColumn("item", F.monotonically_increasing_id()))
    packed = items.join(
        _assign_sequences(items.select(*_SORT_COLUMNS), capacity, islands).hint(
            "merge"
        ),
        "item",
    )
    columns = [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    return packed.select(columns + ["ids"] * with_ids)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces packed using `with_ids` into one row per sequence: sequence_id, doc_ids, offsets and ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .withColumn("ids", concatenated_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "parts.doc_id AS doc_ids", "parts.offset AS offsets", "ids"
    )


def _split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, with_ids: bool
) -> DataFrame:
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def split_batch(batch: pa.RecordBatch, texts: Ragged) -> Columns:
        ids = cached_tokenizer(tokenizer_bc.value).encode(texts, end_id)
        n_pieces = -(-ids.lengths() // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = ragged_arange(n_pieces)
        lengths = np.minimum(capacity, ids.lengths()[doc_idx] - piece_idx * capacity)
        pieces = Ragged(ids.values, lengths_to_offsets(lengths))
        checksums = list(map(zlib.crc32, pieces.rows()))
        columns = [
            batch["doc_id"].take(doc_idx),
            piece_idx,
            piece_idx * capacity,
            lengths,
            checksums,
        ]
        return columns + [pieces.to_binary()] * with_ids

    schema = (
        "doc_id long, piece int, start long, length long, ids_crc32 long"
        + ", ids binary" * with_ids
    )
    return map_texts(select_texts(docs, repair=True), split_batch, schema)


def _assign_sequences(
    items: DataFrame, capacity: int, islands: IslandConfig
) -> DataFrame:
    """Return (item, sequence_id, offset). Each round carries over at most half of its items, typically about 0.1%."""
    finalized, base_id = [], 0
    while True:
        ranked, n_items = running_total(items, _SORT_COLUMNS, F.lit(1), "rank")
        n_pools = max(1, math.ceil(n_items / islands.pool_size))
        pooled = ranked.withColumns(
            {"pool": F.col("rank") % n_pools, "place": F.expr(f"rank div {n_pools}")}
        )
        pools = pooled.groupBy("pool").agg(
            F.sort_array(F.collect_list(F.col("length").cast("int"))).alias("lengths")
        )
        packings = _select_best_packings(
            _evolve_islands(pools, capacity, islands), capacity
        )
        sequence_id = (
            base_id + F.col("pool") * islands.pool_size + F.col("bin")
        ).alias("sequence_id")
        assigned = pooled.join(packings.hint("merge"), ["pool", "place"]).select(
            *_SORT_COLUMNS, sequence_id, "offset", "loose"
        )
        if n_pools == 1:
            return reduce(DataFrame.unionByName, finalized, assigned).select(
                "item", "sequence_id", "offset"
            )
        assigned = materialize(assigned)
        finalized.append(assigned.filter("NOT loose"))
        items = assigned.filter("loose").select(*_SORT_COLUMNS)
        base_id = base_id + n_pools * islands.pool_size


def _evolve_islands(
    pools: DataFrame, capacity: int, islands: IslandConfig
) -> DataFrame:
    """Run all epochs and return (pool, island, lengths, packings). The shuffle between epochs performs migration."""

    def run_epoch(batches: Batches, epoch: int) -> Iterator[Columns]:
        for batch in batches:
            for pool, island, lengths, packings in _iter_populations(
                batch, "pool", "island"
            ):
                packer = GeneticPacker(
                    lengths, capacity, (islands.seed, pool, island, epoch)
                )
                parents = packings or packer.founders(islands.population)
                best = [
                    child.tobytes()
                    for child in packer.evolve(
                        parents, islands.population, islands.generations
                    )
                ]
                yield [pool, pool], [island, (island + 1) % islands.count], [
                    lengths,
                    lengths,
                ], [best, best[:1]]

    island_id = F.explode(F.sequence(F.lit(0), F.lit(islands.count - 1)))
    populations = pools.withColumns(
        {"island": island_id, "packings": F.array().cast("array<binary>")}
    )
    for epoch in range(islands.epochs):
        merged = _merge_populations(
            populations.repartition(get_shuffle_partitions(pools), "pool", "island"),
            "pool",
            "island",
        )
        populations = map_batches(
            merged,
            lambda batches, epoch=epoch: run_epoch(batches, epoch),
            "pool long, island int, lengths array<int>, packings array<binary>",
        )
    return populations


def _select_best_packings(populations: DataFrame, capacity: int) -> DataFrame:
    """Return each pool's best packing as (pool, place, bin, offset, loose).

    `loose` flags the items of the least-filled bin for repacking, unless it is full or holds over half of the items.
    """

    def compute_placements(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for pool, lengths, packings in _iter_populations(batch, "pool"):
                packer = GeneticPacker(lengths, capacity, (pool,))
                bins = min(packings, key=packer.cost)
                bin_loads = packer.fills(bins)
                order = np.lexsort([-lengths, bins])
                offsets = np.empty(len(bins), np.int64)
                offsets[order] = (
                    lengths_to_offsets(lengths[order])[:-1]
                    - lengths_to_offsets(bin_loads)[bins[order]]
                )
                in_emptiest_bin = bins == bin_loads.argmin()
                needs_repack = in_emptiest_bin & (
                    bin_loads.min() < capacity
                    and 2 * in_emptiest_bin.sum() <= len(bins)
                )
                yield np.full(len(bins), pool), np.arange(
                    len(bins)
                ), bins, offsets, needs_repack

    return map_batches(
        _merge_populations(populations, "pool"),
        compute_placements,
        "pool long, place long, bin int, offset long, loose boolean",
    )


def _merge_populations(populations: DataFrame, *keys: str) -> DataFrame:
    packings = F.sort_array(F.flatten(F.collect_list("packings")))
    return populations.groupBy(*keys).agg(
        F.first("lengths").alias("lengths"), packings.alias("packings")
    )


def _iter_populations(batch: pa.RecordBatch, *keys: str) -> Iterator[tuple]:
    """Iterate over the rows of a batch as (*keys, lengths, packings) tuples."""
    packings = (
        [np.frombuffer(packing, np.int32) for packing in row]
        for row in batch["packings"].to_pylist()
    )
    return zip(
        *(batch[key].to_pylist() for key in keys),
        Ragged.of_lists(batch["lengths"]).rows(),
        packings,
    )
