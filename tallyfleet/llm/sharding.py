"""Shard rows using consistent hashing with virtual nodes and bounded loads.

Each key is assigned to the shard of the next virtual node clockwise, skipping shards that are full. No shard exceeds
its capacity, and changing the shard count moves only slightly more keys than the required minimum.

Inserting keys one at a time would be sequential. Since keys on the same arc of the ring probe the same nodes, we count
keys per arc, simulate the insertion on those counts, and then assign each key by its rank within its arc.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.llm.totals import long_array

# Maximum number of rows in the collected counts and the broadcast assignment plan. Each row takes tens of bytes.
_MAX_CELLS = 2**20


@dataclass(frozen=True)
class Ring:
    """A consistent-hash ring of `n_shards` shards, each with `virtual_nodes` virtual nodes.

    With `slack` 0, shard sizes differ by at most one. Otherwise a shard holds up to (1 + slack) times the mean, so
    fewer keys overflow. A second hash splits the keys into `waves` insertion rounds. This way the same late-inserted
    keys overflow regardless of shard count, and each cell (a wave and arc pair) is small enough to rank in one task.
    """

    n_shards: int
    virtual_nodes: int = 128
    slack: float = 0.0
    waves: int = 16

    def __post_init__(self):
        if min(self.n_shards, self.virtual_nodes, self.waves) < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and a wave, and no negative slack"
            )
        if self.n_shards * self.virtual_nodes * self.waves > _MAX_CELLS:
            raise ValueError(
                f"shards x virtual nodes x waves must not exceed {_MAX_CELLS}"
            )

    @classmethod
    def of(cls, n_shards: int, slack: float = 0.0) -> "Ring":
        """Create a ring of up to a million shards. Above 512 shards, reduce waves first, then virtual nodes."""
        cells_per_shard = max(_MAX_CELLS // max(n_shards, 1), 1)
        virtual_nodes = min(cls.virtual_nodes, cells_per_shard)
        return cls(
            n_shards,
            virtual_nodes,
            slack,
            min(cls.waves, cells_per_shard // virtual_nodes),
        )

    def nodes(self) -> list[tuple[int, int]]:
        """Return (position, shard) for each virtual node in ring order. Positions are signed 64-bit integers."""
        return sorted(
            (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) - 2**63, shard)
            for shard in range(self.n_shards)
            for node in range(self.virtual_nodes)
        )

    def cell(self, position: Column, row_hash: Column) -> Column:
        """Return a row's cell id, which combines its wave and its ring node.

        The wave is derived from `row_hash`. The node is the first at or after `position`, found by binary search.
        """
        nodes = self.nodes()
        positions = long_array(node_position for node_position, _ in nodes)
        strides = F.array(
            *(F.lit(2**power) for power in reversed(range(len(nodes).bit_length())))
        )

        def search_step(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(positions, index + stride - 1) < position, index + stride
            ).otherwise(index)

        wave = F.pmod(F.hash(row_hash), F.lit(self.waves))
        return wave * len(nodes) + F.aggregate(strides, F.lit(0), search_step) % len(
            nodes
        )

    def insert(
        self, counts: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Simulate inserting each (cell, count). Yield the cell and its ranges as (start rank, shard, start slot)."""
        counts = sorted(counts)
        node_shards = [shard for _, shard in self.nodes()]
        loads = [0] * self.n_shards
        n_keys = sum(count for _, count in counts)
        capacity = math.ceil((1 + self.slack) * n_keys / self.n_shards)
        # Without slack, only this many shards may reach ceil(mean); the rest are capped at one less.
        full_shard_quota = (
            self.n_shards if self.slack else n_keys - (capacity - 1) * self.n_shards
        )
        for cell, count in counts:
            node, rank, ranges = cell, 0, []
            while rank < count:
                shard, node = node_shards[node % len(node_shards)], node + 1
                if (n_assigned := min(count - rank, capacity - loads[shard])) <= 0:
                    continue
                ranges.append((rank, shard, loads[shard]))
                rank, loads[shard] = rank + n_assigned, loads[shard] + n_assigned
                if (
                    loads[shard] == capacity
                    and (full_shard_quota := full_shard_quota - 1) == 0
                ):
                    capacity -= 1
            yield cell, ranges


def assign_shards(
    df: DataFrame, ring: Ring, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add or replace the columns `shard` and `slot`, a contiguous zero-based index within the shard.

    Rows with the same `key` go to the same shard while it has capacity. `row_id` salts rows across waves, so a hot key
    is ranked by multiple tasks. The assignment depends only on these two columns, which are read twice; the full rows
    are shuffled once. Null is treated as a regular value, and duplicate rows each get their own slot. Empty input
    returns an empty DataFrame.
    """
    hashes = F.xxhash64(key).alias("position"), F.xxhash64(row_id).alias("identity")
    hashed_df = df.drop("shard", "slot").select(F.struct("*").alias("row"), *hashes)
    hashed_df = hashed_df.withColumn(
        "cell", ring.cell(F.col("position"), F.col("identity"))
    )
    plan = dict(ring.insert(hashed_df.groupBy("cell").count().collect()))

    range_type = pa.struct(
        [("rank", pa.int64()), ("shard", pa.int32()), ("slot", pa.int64())]
    )
    plan_columns = {
        "cell": pa.array(plan, pa.int32()),
        "stretches": pa.array(plan.values(), pa.list_(range_type)),
    }
    cell_window = Window.partitionBy("cell").orderBy("position", "identity")
    matching_range = F.element_at(
        F.filter("stretches", lambda rank_range: rank_range["rank"] <= F.col("rank")),
        -1,
    )
    return (
        hashed_df.withColumn("rank", F.row_number().over(cell_window) - 1)
        .join(
            F.broadcast(df.sparkSession.createDataFrame(pa.table(plan_columns))), "cell"
        )
        .select("row", "rank", matching_range.alias("stretch"))
        .select(
            "row.*",
            "stretch.shard",
            F.expr("stretch.slot + rank - stretch.rank").alias("slot"),
        )
    )


def write_shards(
    df: DataFrame,
    ring: Ring,
    out_dir: str,
    key: str = "doc_id",
    rows_per_file: int = 100_000,
) -> None:
    """Write Parquet to a new directory, partitioned by shard. Each file holds a sorted range of slots."""
    sharded_df = assign_shards(df, ring, key).repartition(
        "shard", F.expr(f"slot div {rows_per_file}")
    )
    writer = sharded_df.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(out_dir)
