"""Exact order statistics for groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.functions.text import any_of
from tallyfleet.operators.ordered import SLICE_COLUMN


def compute_order_statistics(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **rank_fns: Callable[[Column], Column]
) -> DataFrame:
    """Return each key's `total` weight and its values at the given ranks.

    `histogram` must contain the keys, `value_col`, `weight` and a `slice_key` that is non-decreasing in value order.
    Each rank function maps the total to a 1-based rank. Cumulative slice weights locate the slice containing
    each rank, so only those slices are sorted.
    """
    group_cols = [*keys, SLICE_COLUMN]
    total = F.col("total")
    key_window = Window.partitionBy(*keys)
    slices_df = histogram.groupBy(*group_cols).agg(
        F.sum(F.sum("weight")).over(key_window).alias("total"),
        F.sum(F.sum("weight"))
        .over(key_window.orderBy(SLICE_COLUMN))
        .alias("slice_end"),
        F.sum("weight").alias("slice_weight"),
    )
    slice_offset = F.col("slice_end") - F.col("slice_weight")
    target_slices_df = slices_df.filter(
        any_of(
            *[
                rank_fn(total).between(slice_offset + 1, F.col("slice_end"))
                for rank_fn in rank_fns.values()
            ]
        )
    )
    cumulative_weight = slice_offset + F.sum("weight").over(
        Window.partitionBy(*group_cols).orderBy(value_col)
    )
    agg_exprs = [
        F.min(F.when(F.col("reached") >= rank_fn(total), F.col(value_col))).alias(name)
        for name, rank_fn in rank_fns.items()
    ]
    return (
        histogram.join(target_slices_df, group_cols)
        .withColumn("reached", cumulative_weight)
        .groupBy(*keys, "total")
        .agg(*agg_exprs)
    )


def compute_medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's `total` weight and exact `median`, averaging the two middle values when the total is even."""
    middle_values_df = compute_order_statistics(
        histogram,
        keys,
        value_col,
        lower=lambda n: F.shiftright(n + 1, 1),
        upper=lambda n: F.shiftright(n, 1) + 1,
    )
    return middle_values_df.select(
        *keys, "total", (F.col("lower") / 2 + F.col("upper") / 2).alias("median")
    )
