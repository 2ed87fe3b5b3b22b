"""Prefix-filter blocking for shingle sets, which guarantees that any two similar sets share at least one block.

With shingles ordered rarest first, two similar sets must share a shingle in their prefixes. The sets whose prefixes
contain a given shingle form a block identified by the smallest set key (the leader), so near-duplicates that share
hundreds of prefix shingles still end up in only a few blocks.

Each task pre-aggregates its postings, emitting a shingle once per slice of texts with the sets that contain it grouped
into one bundle. This limits skew: even a shingle in the prefixes of a third of the corpus yields one row per slice.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.llm.arrays import Ragged, ragged_arange
from tallyfleet.llm.documents import ROW_KEY_TYPE, Columns, map_texts
from tallyfleet.llm.shingles import ShingleOrder
from tallyfleet.sources.folders import materialize

_SLICE_SCHEMA = f"""
    documents array<struct<row_key {ROW_KEY_TYPE}, digest binary, set_key long, size int>>,
    postings array<struct<shingle long, bundle long, leader long, size int, reach int>>,
    bundles array<struct<bundle long, set_key long>>
"""


def summarise_slices(
    df: DataFrame, order: Broadcast[ShingleOrder], threshold_pct: int
) -> DataFrame:
    """Scan (row_key, text) once and materialise one row per slice of texts with its documents, postings and bundles.

    Each document has the 128-bit digest of its shingle set, a shorter set_key used only for routing, and the set size.
    """

    def summarise_slice(batch: pa.RecordBatch, texts: Ragged) -> Columns:
        sets = order.value.sets(texts)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets.rows()]
        keys = np.frombuffer(b"".join(digests), np.int64)[::2]
        documents = _singleton_list_array(
            row_key=batch["row_key"], digest=digests, set_key=keys, size=sets.lengths()
        )
        return documents, *_build_postings(sets, keys, threshold_pct)

    return materialize(map_texts(df, summarise_slice, _SLICE_SCHEMA))


def blocks(slices_df: DataFrame) -> DataFrame:
    """Return the distinct (block, set_key) pairs of blocks with at least two sets. `block` is the leader's set_key."""
    size_window = Window.partitionBy("shingle").orderBy("size")
    preceding_window = size_window.rowsBetween(Window.unboundedPreceding, -1)
    size = F.col("size")
    max_match_size = F.col("reach")
    is_bundled = F.col("bundle") != F.col("leader")
    may_match = (
        (F.max(max_match_size).over(preceding_window) >= size)
        & (F.min(size).over(preceding_window) <= max_match_size)
        | (F.lead(size).over(size_window) <= max_match_size)
        | is_bundled & (size <= max_match_size)
    )
    candidates_df = materialize(
        slices_df.select(F.inline("postings"))
        .withColumn("may_match", may_match)
        .filter("may_match")
        .select(
            F.min("leader").over(Window.partitionBy("shingle")).alias("block"),
            "bundle",
            "leader",
        )
        .filter("bundle != block")
        .distinct()
    )
    bundle_members_df = slices_df.select(F.inline("bundles")).distinct()
    return (
        candidates_df.filter(is_bundled)
        .join(bundle_members_df.hint("merge"), "bundle")
        .select("block", "set_key")
        .unionByName(
            candidates_df.select(
                "block", F.explode(F.array("block", "leader")).alias("set_key")
            )
        )
        .distinct()
    )


def _build_postings(
    sets: Ragged, keys: np.ndarray, threshold_pct: int
) -> tuple[pa.Array, pa.Array]:
    """Build the postings for a slice, along with the members of each bundle that has more than one set.

    A posting aggregates the sets whose prefixes contain a shingle: the sum of their keys (`bundle`), their minimum key
    (`leader`), their minimum `size` and their maximum `reach`. A set's reach is the positional filter bound, the size
    of the largest set that could still match it if this were their first common shingle.
    """
    keys, row_indices = np.unique(keys, return_index=True)
    sizes = sets.lengths()[row_indices]
    prefix_lengths = np.minimum(sizes * (100 - threshold_pct) // 100 + 1, sizes)
    prefixes = Ragged.of_ranges(
        sets.values.view(np.int64), sets.offsets[row_indices], prefix_lengths
    )
    by_shingle = np.argsort(prefixes.values)
    shingles = prefixes.values[by_shingle]
    set_indices = prefixes.owners()[by_shingle]
    keys = keys[set_indices]
    sizes = sizes[set_indices]
    max_match_sizes = (100 + threshold_pct) * (
        sizes - ragged_arange(prefix_lengths)[by_shingle]
    ) // threshold_pct - sizes

    group_starts = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]))
    postings = {
        "shingle": shingles[group_starts],
        "bundle": np.add.reduceat(keys, group_starts),
        "leader": np.minimum.reduceat(keys, group_starts),
        "size": np.minimum.reduceat(sizes, group_starts),
        "reach": np.maximum.reduceat(max_match_sizes, group_starts),
    }
    n_members = np.diff(group_starts, append=len(shingles))
    bundled = np.flatnonzero(n_members > 1)
    bundle_ids, first_indices = np.unique(
        postings["bundle"][bundled], return_index=True
    )
    members = Ragged.of_ranges(
        keys, group_starts[bundled[first_indices]], n_members[bundled[first_indices]]
    )
    # Sort by leader so that a set's rows are adjacent and compress to little more than their shingles.
    by_leader = np.argsort(postings["leader"])
    return (
        _singleton_list_array(
            **{name: column[by_leader] for name, column in postings.items()}
        ),
        _singleton_list_array(
            bundle=bundle_ids[members.owners()], set_key=members.values
        ),
    )


def _singleton_list_array(**fields) -> pa.Array:
    """Build a single-row Arrow array holding a list of structs with the given fields."""
    structs = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays([0, len(structs)], structs)
