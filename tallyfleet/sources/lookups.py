"""Micro-batch lookups against tables that grow with the fleet, at a cost proportional to the batch size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyfleet.functions.text import any_of
from tallyfleet.operators.joins import fits_broadcast, prefiltered
from tallyfleet.sources.folders import materialize

# Small Parquet pages let a scan of sorted files skip all but a few hundred rows per key.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}

_MAX_PUSHDOWN_KEYS = 32


def build_pushdown_filter(
    keys: DataFrame, predicate: Callable[[Row], Column]
) -> Column:
    """Build a page-skipping filter by ORing `predicate` over the distinct keys. With too many keys, match all rows."""
    key_rows = keys.distinct().limit(_MAX_PUSHDOWN_KEYS + 1).collect()
    return (
        F.lit(True)
        if len(key_rows) > _MAX_PUSHDOWN_KEYS
        else any_of(F.lit(False), *map(predicate, key_rows))
    )


class LookupTable:
    """A static lookup table for a stream, sorted by `key` within partitions, then materialized and sized once."""

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        self.rows = materialize(rows.sortWithinPartitions(key), **SMALL_PAGE_OPTIONS)
        self._is_small = fits_broadcast(self.rows)

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the batch's keys, for use as the right side of a join.

        The table is not shuffled to find them. A small table is broadcast to avoid shuffling the batch;
        a large one is prefiltered, with few false positives.
        """
        keys = batch_df.select(self.key)
        pruned_df = self.rows.filter(
            build_pushdown_filter(keys, lambda row: F.col(self.key) == row[0])
        )
        return (
            F.broadcast(pruned_df)
            if self._is_small
            else prefiltered(pruned_df, keys, [self.key])
        )
