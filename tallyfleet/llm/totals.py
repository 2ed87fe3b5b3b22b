"""Add running totals and group aggregates to each row without sending a whole table or group to a single task."""

from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.session import get_shuffle_partitions
from tallyfleet.sources.folders import materialize


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array<long> column from a single literal, avoiding one JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def running_total(
    rows: DataFrame, order: Sequence[str], amount: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Return the rows with the exclusive prefix sum of `amount` by `order` as `output_col`, and the grand total.

    The rows are range-partitioned and materialized, and one sum per partition is collected. Spark reads the input
    twice because it samples the range boundaries first, so pass a materialized DataFrame.
    """
    n_ranges = get_shuffle_partitions(rows)
    ranged_df = materialize(
        rows.repartitionByRange(n_ranges, *order).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    range_sums = dict(ranged_df.groupBy("range_no").agg(F.sum(amount)).collect())
    offsets = list(
        accumulate(
            (range_sums.get(range_no, 0) for range_no in range(n_ranges)), initial=0
        )
    )
    window = (
        Window.partitionBy("range_no")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = (
        long_array(offsets)[F.col("range_no")] + F.sum(amount).over(window) - amount
    )
    return ranged_df.withColumn(output_col, prefix_sum).drop("range_no"), offsets[-1]


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **totals: tuple[Callable[..., Column], Column | str]
) -> DataFrame:
    """Add group aggregates to each row, each given as (F.sum, F.min or F.max; a column). Keys must not be null.

    Groups are salted by a hash of `spread_by`, with one salt value per shuffle partition, and each salt present in a
    group gets its own copy of the result. This spreads skewed groups across tasks without replicating small ones.
    """
    salted_df = rows.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(rows)))
    )
    partial_df = salted_df.groupBy(*keys, "salt").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in totals.items())
    )
    group_window = Window.partitionBy(*keys)
    totals_df = partial_df.withColumns(
        {name: agg_fn(name).over(group_window) for name, (agg_fn, _) in totals.items()}
    )
    return salted_df.join(totals_df.hint("merge"), [*keys, "salt"]).drop("salt")
