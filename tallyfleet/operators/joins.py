"""Equi-joins for skewed or nullable join keys.

None of them broadcasts based on the optimizer's size estimate, which is unreliable after parsing JSON or exploding
arrays. They broadcast only a fixed-size bitmap, or a side that `broadcast_if_small` has found to be small enough.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.session import get_shuffle_partitions

# Number of 64-bit words in a 2 MB bitmap.
_BITMAP_WORDS = 2**18


def get_salt_count(df: DataFrame) -> int:
    """Return the number of salt values per join key: 3 for 8 shuffle partitions, 100 for 10,000."""
    return math.isqrt(get_shuffle_partitions(df) - 1) + 1


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Whether rows that no longer change stay within spark.sql.autoBroadcastJoinThreshold when copied to every lane.

    They are measured as JSON. Their files would mislead: equal configurations compress to almost nothing.
    """
    threshold = materialized_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    size_bytes = F.zeroifnull(
        F.sum(F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})))
    )
    return (
        threshold >= 0
        and materialized_df.agg(size_bytes).first()[0] * get_salt_count(materialized_df)
        <= threshold
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the right side of a join if it fits. Do not replicate its rows before that join."""
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def salted_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join to handle key skew in `many`, whose `by` columns must vary within a key.

    `few`, which should be far smaller, is replicated for every salt value. Salting also gives each side
    a dedicated shuffle, which adaptive query execution needs to split a skewed key further.
    """
    salted_df = many.withColumn(
        "salt", F.pmod(F.hash(*by), F.lit(get_salt_count(many)))
    )
    replicated_df = few.selectExpr(
        "*", f"explode(sequence(0, {get_salt_count(many) - 1})) AS salt"
    )
    return shuffle_join(salted_df, replicated_df, [*keys, "salt"], how).drop("salt")


def spread_join(
    many: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like `salted_join` when `other` is too large to replicate for every salt value.

    Each key is salted across all shuffle partitions, and rows of `other` are replicated only for the salt values
    their key uses. `many` is read twice, so it must be deterministic.
    """
    salted_df = many.withColumn(
        "salt", F.pmod(F.hash(*by), F.lit(get_shuffle_partitions(many)))
    )
    used_salts_df = salted_df.groupBy(*keys).agg(F.collect_set("salt").alias("salt"))
    replicated_df = shuffle_join(other, used_salts_df, keys).withColumn(
        "salt", F.explode("salt")
    )
    return shuffle_join(salted_df, replicated_df, [*keys, "salt"], how).drop("salt")


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join inputs whose size Spark cannot estimate, unless the right side has a broadcast hint."""
    return left.hint("merge").join(right, list(keys), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe equi-join, keeping the key columns of the left side."""
    join_key = F.struct(*keys)
    joined_df = left.withColumn("join_key", join_key).join(
        right.withColumn("join_key", join_key).drop(*keys), "join_key", how
    )
    return joined_df.drop("join_key")


def with_bloom_filter_match(
    df: DataFrame, lookup_df: DataFrame, *probe_keys: Sequence[Column | str]
) -> DataFrame:
    """Add `maybe_wanted`, true if any probe key may match a row of `lookup_df`, without shuffling `df`.

    The lookup rows are hashed into a bitmap. There are no false negatives; false positives are rare,
    but increase as the lookup grows to millions of rows.
    """

    def word_index(key_cols: Sequence[Column | str]) -> Column:
        return F.shiftright(F.xxhash64(*key_cols), 6).bitwiseAND(_BITMAP_WORDS - 1)

    def bit_mask(key_cols: Sequence[Column | str]) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.xxhash64(*key_cols).bitwiseAND(63).cast("int"),
        )

    bitmap_df = lookup_df.groupBy(word_index(lookup_df.columns).alias("word")).agg(
        F.bit_or(bit_mask(lookup_df.columns)).alias("word_bits")
    )
    df = df.withColumn("maybe_wanted", F.lit(False))
    for key_cols in probe_keys:
        is_set = F.zeroifnull("word_bits").bitwiseAND(bit_mask(key_cols)) != 0
        joined_df = df.join(
            F.broadcast(bitmap_df), word_index(key_cols) == F.col("word"), "left"
        )
        df = joined_df.withColumn("maybe_wanted", F.col("maybe_wanted") | is_set).drop(
            "word", "word_bits"
        )
    return df


def prefiltered(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key is not in `lookup_df` using a Bloom filter, without shuffling `df`.

    False positives may remain, so an exact join must follow.
    """
    return (
        with_bloom_filter_match(df, lookup_df.select(*keys), keys)
        .filter("maybe_wanted")
        .drop("maybe_wanted")
    )
