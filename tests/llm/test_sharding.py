"""Test that count-based sharding matches sequential insertion, balances exactly and reassigns few keys."""

from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyfleet.llm.sharding import Ring, assign_shards, write_shards
from tests.llm.corpus import to_multiset, edge_case_rows, table


def keys(spark, count):
    return spark.range(count).toDF("doc_id")


def get_shard_assignments(df, ring) -> dict[int, int]:
    return dict(assign_shards(df, ring).select("doc_id", "shard").collect())


def assert_balanced_and_gapless(assignments, n_shards):
    loads = Counter(row.shard for row in assignments)
    assert max(loads.values()) - min(loads[shard] for shard in range(n_shards)) <= 1
    slots = [(shard, slot) for shard in range(n_shards) for slot in range(loads[shard])]
    assert sorted((row.shard, row.slot) for row in assignments) == slots


@pytest.mark.parametrize("slack, capacity", [(0, 200), (0.25, 250)])
def test_assignments_match_sequential_insertion(spark, slack, capacity):
    ring = Ring(10, virtual_nodes=3, slack=slack, waves=4)
    df = keys(spark, 2000)
    positions, owners = zip(*ring.nodes())
    hashed = df.select(
        F.pmod(F.hash(F.xxhash64("doc_id")), F.lit(4)), F.xxhash64("doc_id"), "doc_id"
    ).collect()
    insertions = sorted(
        (wave, bisect_left(positions, pos) % len(owners), pos, doc_id)
        for wave, pos, doc_id in hashed
    )
    loads, expected = Counter(), Counter()
    for _, node, _, doc_id in insertions:
        shard = next(
            owner for owner in owners[node:] + owners[:node] if loads[owner] < capacity
        )
        expected[doc_id, shard, loads[shard]] += 1
        loads[shard] += 1
    assert max(loads.values()) == capacity
    assert to_multiset(assign_shards(df.repartition(5), ring)) == expected


@pytest.mark.parametrize("count", [1, 15, 17, 1000])
def test_shard_sizes_differ_by_at_most_one(spark, count):
    assert_balanced_and_gapless(
        assign_shards(keys(spark, count), Ring(16)).collect(), 16
    )


def test_adding_shard_or_keys_reassigns_few_keys(spark):
    before = get_shard_assignments(keys(spark, 20_000), Ring(16))
    for df, ring, max_moved_ratio in (
        (keys(spark, 20_000), Ring(17), 2 / 17),
        (keys(spark, 20_400), Ring(16), 0.02),
    ):
        after = get_shard_assignments(df, ring)
        assert sum(
            after[doc_id] != shard for doc_id, shard in before.items()
        ) < max_moved_ratio * len(before)


def test_edge_case_rows_keep_columns_and_get_unique_slots(spark):
    docs = table(spark, edge_case_rows() + [(None, "")] * 30)
    sharded_df = assign_shards(docs.withColumn("shard", F.lit("old")), Ring(4))
    assert_balanced_and_gapless(sharded_df.collect(), 4)
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(docs)
    assert assign_shards(table(spark, []), Ring(4)).count() == 0


def test_hot_key_overflows_and_most_other_keys_stay_colocated(spark):
    df = keys(spark, 3000).withColumn(
        "source", F.expr("if(doc_id < 1000, 0, doc_id div 2)")
    )
    assignments = assign_shards(df, Ring(16), key="source").collect()
    assert_balanced_and_gapless(assignments, 16)
    shards_per_source = Counter(
        source for source, _ in {(row.source, row.shard) for row in assignments}
    )
    assert shards_per_source[0] >= 6 and Counter(shards_per_source.values())[1] > 500


def test_written_shards_match_assignments(spark, tmp_path):
    write_shards(keys(spark, 100), Ring(3), str(tmp_path / "out"), rows_per_file=10)
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert to_multiset(written_df, "doc_id", "shard", "slot") == to_multiset(
        assign_shards(keys(spark, 100), Ring(3))
    )


def test_rejects_oversized_ring():
    with pytest.raises(ValueError):
        Ring(100_000)


def test_ten_thousand_shards_are_balanced(spark):
    assert Ring.of(16) == Ring(16)
    assert_balanced_and_gapless(
        assign_shards(keys(spark, 25_000), Ring.of(10_000)).collect(), 10_000
    )
