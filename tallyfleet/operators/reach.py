"""Count the distinct nodes that each owner reaches through its instances.

Joining owners to nodes on a hub instance (one with many owners and many nodes) would produce their Cartesian
product. To avoid this, owners and nodes are each grouped by their set of hub instances. The nodes in each set are
aggregated once, and the join runs between sets. All other instances have few rows on one side and are joined directly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.text import present
from tallyfleet.operators.joins import shuffle_join, spread_join
from tallyfleet.session import run_concurrently
from tallyfleet.sources.folders import materialize

HUB_DEGREE = 32
_ROWS_PER_LANE = 20_000


def aggregate_reachable_nodes(
    owner_instances: DataFrame,
    node_instances: DataFrame,
    owner_keys: Sequence[str],
    node_values: DataFrame | None = None,
    by: Sequence[str] = (),
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Compute `node_count`, `value_count`, `value_sum` and `value_max` for each owner and `by` group with a node.

    `owner_instances` has distinct rows of `owner_keys` and instance; `node_instances` has distinct rows of instance,
    node_ip and the `by` columns. `node_values` supplies a `value` for some nodes. Each node counts once per owner.
    """
    member_keys = ["node_ip", *by]
    edges = _with_degrees(
        owner_instances.select(*owner_keys, "instance"),
        node_instances.select(*member_keys, "instance"),
    )
    is_hub = F.least("owners", "members") > hub_degree
    # Fingerprint a set of any size with two independently seeded XOR aggregates of its hashes.
    hub_set = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "instance")) for seed in (1, 2)]
    ).alias("hub_set")
    hub_sets, direct_pairs = run_concurrently(
        owner_instances.sparkSession,
        lambda: materialize(
            edges.filter(is_hub)
            .groupBy("is_owner", *owner_keys, *member_keys)
            .agg(hub_set)
        ),
        lambda: materialize(_pairs(edges.filter(~is_hub), owner_keys, member_keys)),
    )
    owner_sets = hub_sets.filter("is_owner").select(
        *owner_keys, F.col("hub_set").alias("owner_set")
    )
    member_sets = hub_sets.filter("NOT is_owner").select(
        *member_keys, F.col("hub_set").alias("member_set")
    )

    def get_hub_instances(
        sets_df: DataFrame, keys: Sequence[str], set_column: str
    ) -> DataFrame:
        representatives = (
            sets_df.groupBy(set_column)
            .agg(F.min(F.struct(*keys)).alias("example"))
            .select(set_column, "example.*")
        )
        return shuffle_join(edges.filter(is_hub), representatives, keys).select(
            set_column, "instance"
        )

    def aggregate_nodes(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
        if node_values is None:
            with_values = nodes.withColumn("value", F.lit(None).cast("double"))
        else:
            with_values = spread_join(
                nodes, node_values, ["node_ip"], by=keys, how="left"
            )
        return with_values.groupBy(*keys, *by).agg(
            F.count("*").alias("node_count"),
            F.count("value").alias("value_count"),
            F.sum("value").alias("value_sum"),
            F.max("value").alias("value_max"),
        )

    member_hubs = get_hub_instances(member_sets, member_keys, "member_set")
    owner_hubs = get_hub_instances(owner_sets, owner_keys, "owner_set")
    set_pairs = (
        spread_join(member_hubs, owner_hubs, ["instance"], by=["member_set"])
        .drop("instance")
        .distinct()
    )
    direct_totals = aggregate_nodes(
        spread_join(direct_pairs, member_sets, member_keys, by=owner_keys, how="left"),
        [*owner_keys, "member_set"],
    )
    set_pairs, direct_totals = run_concurrently(
        owner_instances.sparkSession,
        lambda: materialize(set_pairs),
        lambda: materialize(direct_totals),
    )

    set_totals = spread_join(
        set_pairs,
        aggregate_nodes(member_sets, ["member_set"]),
        ["member_set"],
        by=["owner_set"],
    )
    hub_totals = spread_join(
        owner_sets,
        set_totals.groupBy("owner_set", *by).agg(*_merge_aggregates()),
        ["owner_set"],
        by=owner_keys,
    )
    direct_totals = spread_join(
        direct_totals, owner_sets, owner_keys, by=["member_set", *by], how="left"
    )
    # Pairs with no hub on one side bypass the join to avoid skew on the null key.
    set_keys = ["owner_set", "member_set"]
    has_hubs = present(*set_keys)
    non_hub_totals = shuffle_join(
        direct_totals.filter(has_hubs), set_pairs, set_keys, "left_anti"
    ).unionByName(direct_totals.filter(~has_hubs))
    return (
        non_hub_totals.drop("member_set")
        .unionByName(hub_totals)
        .groupBy(*owner_keys, *by)
        .agg(*_merge_aggregates())
    )


def _with_degrees(owner_instances: DataFrame, node_instances: DataFrame) -> DataFrame:
    """Union both tables with an `is_owner` flag and add each instance's `owners` and `members` counts."""
    edges = owner_instances.withColumn("is_owner", F.lit(True)).unionByName(
        node_instances.withColumn("is_owner", F.lit(False)), allowMissingColumns=True
    )
    is_owner = F.col("is_owner")
    degrees = edges.groupBy("instance").agg(
        F.count_if(is_owner).alias("owners"), F.count_if(~is_owner).alias("members")
    )
    return materialize(spread_join(edges, degrees, ["instance"], by=edges.columns))


def _pairs(
    edges: DataFrame, owner_keys: Sequence[str], member_keys: Sequence[str]
) -> DataFrame:
    """Return distinct owner-member pairs that share an instance, salting its larger side in proportion to its size."""
    num_salts = F.ceil(F.greatest("owners", "members") / _ROWS_PER_LANE)
    is_larger_side = F.col("is_owner") == (F.col("owners") > F.col("members"))
    row_salt = F.array(F.pmod(F.xxhash64(*owner_keys, *member_keys), num_salts))
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    salted = edges.withColumn(
        "lane", F.explode(F.when(is_larger_side, row_salt).otherwise(all_salts))
    )
    owners = salted.filter("is_owner").drop(*member_keys)
    members = salted.filter("NOT is_owner").drop(*owner_keys)
    return (
        shuffle_join(owners, members, ["instance", "lane"])
        .select(*owner_keys, *member_keys)
        .distinct()
    )


def _merge_aggregates() -> list[Column]:
    sums = [
        F.sum(name).alias(name) for name in ("node_count", "value_count", "value_sum")
    ]
    return [*sums, F.max("value_max").alias("value_max")]
