"""Aggregations to one row per key. All use partial aggregation before the shuffle, so key skew is not a problem."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by the `order` columns."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*")


def summed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all remaining columns."""
    return rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in rows.columns if name not in keys]
    )
