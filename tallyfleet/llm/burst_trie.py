"""Build a burst trie over conversations to find shared prefixes and the storage saved by deduplicating them.

Each conversation is encoded as a path of turn ids, so no text is shuffled, and identical paths are deduplicated. All
paths start in one container. A container that exceeds its capacity bursts: its root becomes a head (a burst node), and
its suffixes are split into new containers by their next turn id. The final containers are partitioned into shards,
sorted and scanned to build nodes. Each shard with containers under a head emits a partial aggregate for that head, so
no single task processes all conversations with a hot prefix.

Ids are the first 128 bits of SHA-256 digests. A conversation's path (20 bytes per turn) must fit in a task's memory.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate, batched, count, repeat
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.llm.documents import Batches, Columns, map_batches, text_or_empty
from tallyfleet.llm.totals import with_group_totals
from tallyfleet.operators.joins import shuffle_join, spread_join
from tallyfleet.operators.keyed import latest, summed
from tallyfleet.sources.folders import materialize

CAPACITY = 64

_ID_BYTES = 16
_ROOT = bytes(_ID_BYTES)
_FIRST_LEVELS = 8
_ROWS_PER_BATCH = 2**13

_IDENTITY = ("node_id", "parent_id", "turn_id", "conv_id", "depth", "parent_conv_id")
_SWEPT = """
    node_id binary, parent_id binary, turn_id binary, conv_id long, depth long, parent_conv_id long,
    n_convs long, n_children long, n_leaves long, saved_tokens long, is_head boolean
"""


class Trie(NamedTuple):
    """A prefix trie: `nodes` has one row per distinct turn prefix, and `endings` maps each conv_id to its last node_id.

    Each node has node_id, parent_id, turn_id (its last turn), depth and n_children. n_convs counts the conversations
    with that prefix, conv_id is their minimum id, and parent_conv_id is the parent's conv_id. Two columns aggregate
    over the subtree, including the node itself: n_leaves counts leaf nodes, and saved_tokens counts the code points
    saved by storing each node's text only once.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, capacity: int = CAPACITY
) -> Trie:
    """Build a trie from `turns` (conv_id, turn, role, text). `conversations` can add conv_ids that have no turns.

    Turns are ordered by `turn`, nulls first, with ties broken by turn id. Duplicate rows count as separate turns. A
    null role or text is treated as empty, and long texts are not truncated. Rows with a null conv_id and any other
    columns are ignored. Empty input produces no nodes, not even a root. `capacity` is the maximum number of suffixes
    per container and affects only performance.
    """
    if capacity < 1:
        raise ValueError("a container must hold at least one suffix")
    paths = materialize(_paths(turns, conversations))
    distinct_paths = paths.groupBy("turn_ids", "lengths").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    shards = (
        _burst_into_containers(materialize(distinct_paths), capacity)
        .repartition("container")
        .sortWithinPartitions("turn_ids")
    )
    shard_nodes = materialize(
        map_batches(shards.drop("container"), _build_shard_nodes, _SWEPT)
    )
    heads, non_heads = (
        shard_nodes.filter(F.col("is_head") == is_head).drop("is_head")
        for is_head in (True, False)
    )
    endings = paths.select(
        "conv_id", F.aggregate("turn_ids", F.lit(_ROOT), _child_id).alias("node_id")
    )
    return Trie(non_heads.unionByName(summed(heads, _IDENTITY)), endings)


def with_turn_texts(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the role and text of each node's last turn (null for the root). Together with `endings`, this is lossless."""
    texts = turns.select(
        "conv_id",
        _turn_id().alias("turn_id"),
        _role_or_empty().alias("role"),
        text_or_empty().alias("text"),
    )
    return shuffle_join(nodes, texts.distinct(), ["conv_id", "turn_id"], "left")


def find_longest_prefixes(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Find the longest matching prefix in the trie for each conversation in `turns`, as a prefix cache lookup would.

    Returns conv_id, node_id, depth and shared_tokens, the number of code points in the matched turns. If nothing
    matches or the trie is empty, the conversation maps to the root. Turns are interpreted as in `build_trie`, and empty
    input returns no rows. Only ids are shuffled, and hot prefixes are spread across tasks to avoid skew.
    """

    def iter_prefixes(batches: Batches) -> Iterator[tuple]:
        for path in (path for batch in batches for path in batch.to_pylist()):
            node_ids = accumulate(path["turn_ids"], _child_id_bytes, initial=_ROOT)
            yield from zip(
                repeat(path["conv_id"]),
                node_ids,
                count(),
                accumulate(path["lengths"], initial=0),
            )

    schema = "conv_id long, node_id binary, depth long, shared_tokens long"
    prefixes = materialize(
        map_batches(
            _paths(turns, None),
            lambda batches: _to_column_batches(iter_prefixes(batches)),
            schema,
        )
    )
    matched = spread_join(
        prefixes.filter("depth > 0"),
        nodes.select("node_id"),
        ["node_id"],
        by=["conv_id"],
    )
    return latest(
        prefixes.filter("depth = 0").unionByName(matched), ["conv_id"], ["depth"]
    ).select(prefixes.columns)


def compute_ending_digests(endings: DataFrame) -> DataFrame:
    """Compute `ends_sha256` per node_id: the digest of the sorted, comma-separated conv_ids that end at that node.

    Ids are sorted and serialized per id range. Only the hashing, which cannot be parallelized, reads a node's ranges
    sequentially.
    """

    def iter_digests(batches: Batches) -> Iterator[tuple[bytes, str]]:
        node_id = hasher = None
        for batch in batches:
            for row_node_id, joined_ids in zip(
                batch["node_id"].to_pylist(), batch["listed"].to_pylist()
            ):
                if row_node_id == node_id:
                    hasher.update(b"," + joined_ids)
                    continue
                if hasher:
                    yield node_id, hasher.hexdigest()
                node_id = row_node_id
                hasher = hashlib.sha256(joined_ids)
        if hasher:
            yield node_id, hasher.hexdigest()

    joined_ids = (
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
        .cast("binary")
        .alias("listed")
    )
    ranges = endings.groupBy(
        "node_id", F.shiftright("conv_id", 16).alias("range_no")
    ).agg(joined_ids)
    sorted_ranges = ranges.repartition("node_id").sortWithinPartitions(
        "node_id", "range_no"
    )
    return map_batches(
        sorted_ranges,
        lambda batches: _to_column_batches(iter_digests(batches)),
        "node_id binary, ends_sha256 string",
    )


def _role_or_empty() -> Column:
    return F.coalesce(F.col("role").cast("string"), F.lit(""))


def _short_digest(value: Column) -> Column:
    return F.unhex(F.left(F.sha2(value, 256), F.lit(2 * _ID_BYTES)))


def _turn_id() -> Column:
    return _short_digest(
        F.concat_ws(
            ":", F.octet_length(_role_or_empty()), _role_or_empty(), text_or_empty()
        )
    )


def _child_id(node_id: Column, turn_id: Column) -> Column:
    return _short_digest(F.concat(node_id, turn_id))


def _child_id_bytes(node_id: bytes, turn_id: bytes) -> bytes:
    return hashlib.sha256(node_id + turn_id).digest()[:_ID_BYTES]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conv_id with its ordered turn_ids and their text lengths."""
    conv_id = F.col("conv_id").cast("long")
    step = F.struct(
        "turn", _turn_id().alias("turn_ids"), F.length(text_or_empty()).alias("lengths")
    )
    steps = turns.select(conv_id, step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    sorted_steps = F.sort_array(F.collect_list("step")).alias("steps")
    grouped = steps.filter(conv_id.isNotNull()).groupBy("conv_id").agg(sorted_steps)
    return grouped.select("conv_id", "steps.turn_ids", "steps.lengths")


def _burst_into_containers(paths: DataFrame, capacity: int) -> DataFrame:
    """Add `container` (the id of the container's root node) and `heads` (the conv_id of each ancestor head) to paths.

    A path that ends at a head gets its own container. Each pass bursts twice as many levels as the previous one,
    so even a shared prefix of thousands of turns needs only a few passes.
    """
    pending = paths.withColumns(
        {"container": F.lit(_ROOT), "heads": F.array().cast("array<long>")}
    )
    assigned, depth, levels = [], 0, _FIRST_LEVELS
    while not assigned or not pending.isEmpty():
        prefix_ids = F.aggregate(
            F.slice("turn_ids", depth + 1, levels),
            F.array(F.nullif("container", F.lit(b""))),
            lambda acc, turn_id: F.array_append(
                acc, _child_id(F.element_at(acc, -1), turn_id)
            ),
        )
        prefixes = pending.select(
            "conv_id", F.explode(F.slice(prefix_ids, 1, levels)).alias("top")
        )
        prefix_stats = with_group_totals(
            prefixes,
            ["top"],
            "conv_id",
            size=(F.sum, F.lit(1)),
            head=(F.min, "conv_id"),
        )
        # The minimum conv_id never decreases with depth, so sorting by it orders the heads by depth.
        sorted_heads = F.sort_array(F.collect_list("head")).alias("passed")
        heads_by_conv = (
            prefix_stats.filter(F.col("size") > capacity)
            .groupBy("conv_id")
            .agg(sorted_heads)
        )
        new_heads = F.coalesce("passed", F.array())
        updated = shuffle_join(pending, heads_by_conv, ["conv_id"], "left").withColumns(
            {
                "container": F.element_at(
                    F.slice(prefix_ids, 1, F.size(new_heads) + 1), -1
                ),
                "heads": F.concat("heads", new_heads),
            }
        )
        updated = materialize(updated.drop("passed"))
        depth = depth + levels
        levels = 2 * levels
        needs_next_pass = (F.size("heads") == depth) & (F.size("turn_ids") >= depth)
        assigned.append(updated.filter(~needs_next_pass))
        pending = updated.filter(needs_next_pass)
    return reduce(DataFrame.unionByName, assigned)


@dataclass(slots=True)
class _Node:
    """An open node on the traversal stack, with running totals over the paths seen so far in this shard."""

    node_id: bytes
    parent_id: bytes | None
    turn_id: bytes | None
    depth: int
    length: int
    head: int | None
    smallest: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    waiting: list["_Node"] = field(default_factory=list)

    def row(self, parent_conv_id: int | None) -> tuple:
        is_head = self.head is not None
        key_fields = (
            self.node_id,
            self.parent_id,
            self.turn_id,
            self.head if is_head else self.smallest,
            self.depth,
        )
        return (
            *key_fields,
            parent_conv_id,
            self.n_convs,
            self.n_children,
            self.n_leaves,
            self.saved,
            is_head,
        )


def _build_shard_nodes(batches: Batches) -> Iterator[Columns]:
    return _to_column_batches(
        _build_nodes(path for batch in batches for path in batch.to_pylist())
    )


def _build_nodes(sorted_paths: Iterable[dict]) -> Iterator[tuple]:
    """Yield node rows from sorted paths, keeping only the nodes of the current path on the stack."""
    stack: list[_Node] = []
    for path in sorted_paths:
        turn_ids, lengths, heads = (
            [None, *path["turn_ids"]],
            [0, *path["lengths"]],
            path["heads"],
        )
        mismatch_depths = (
            depth
            for depth, (node, turn_id) in enumerate(zip(stack, turn_ids))
            if node.turn_id != turn_id
        )
        yield from _close_nodes(
            stack, next(mismatch_depths, min(len(stack), len(turn_ids)))
        )
        for depth in range(len(stack), len(turn_ids)):
            parent_id = stack[-1].node_id if stack else None
            node_id = _child_id_bytes(parent_id, turn_ids[depth]) if stack else _ROOT
            head = heads[depth] if depth < len(heads) else None
            stack.append(
                _Node(
                    node_id,
                    parent_id,
                    turn_ids[depth],
                    depth,
                    lengths[depth],
                    head,
                    path["conv_id"],
                )
            )
        stack[-1].n_convs += path["copies"]
    yield from _close_nodes(stack, 0)


def _close_nodes(stack: list[_Node], depth: int) -> Iterator[tuple]:
    """Pop nodes at `depth` or deeper and roll up their totals. Rows are buffered until the parent's conv_id is known."""
    while len(stack) > depth:
        node = stack.pop()
        # A head can span many shards. Only the shard with its minimum conv_id counts the node itself.
        is_owner_shard = node.head in (None, node.smallest)
        node.saved += (node.n_convs - is_owner_shard) * node.length
        node.n_leaves += node.head is None and not node.n_children
        yield from (child.row(node.smallest) for child in node.waiting)
        node.waiting.clear()
        if not stack:
            yield node.row(None)
            return
        parent = stack[-1]
        parent.smallest = min(parent.smallest, node.smallest)
        parent.n_convs += node.n_convs
        parent.n_children += is_owner_shard
        parent.n_leaves += node.n_leaves
        parent.saved += node.saved
        if parent.head is None:
            parent.waiting.append(node)
        else:
            yield node.row(parent.head)


def _to_column_batches(rows: Iterable[tuple]) -> Iterator[Columns]:
    return (list(map(list, zip(*batch))) for batch in batched(rows, _ROWS_PER_BATCH))
