"""Base class and shared helpers for streaming jobs.

These jobs must handle arbitrarily late data, so no watermark could ever evict their state. They therefore keep
state in their output tables instead of on executors: each batch is aggregated independently, looks up only the
stored rows in the time ranges it affects, and is committed under its batch ID. A batch replayed after a restart
reads the table snapshots from before that batch and skips the commits it has already made.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfleet.functions.clock import MICROS_PER_SECOND, MINUTE, utc_date
from tallyfleet.functions.text import any_of
from tallyfleet.operators.joins import join_null_safe
from tallyfleet.sources.folders import scratch_scope
from tallyfleet.sources.inputs import DEFAULT_INTAKE, TableStream, Intake
from tallyfleet.sources.tables import KeyedTable

# Rows that later batches look up are partitioned by day and sorted by their timestamp in microseconds.
TIME_INDEX_COLUMNS = ("day", "at_us")
TIME_INDEX_SCHEMA = "day DATE, at_us BIGINT"
TIME_INDEX_LAYOUT = {"partition_by": ["day"], "sort_by": ["at_us"]}

_MAX_FILTER_RANGES = 16


class StreamJob(ABC):
    """A streaming job whose checkpoint and tables share one directory. Rerun it on that directory to resume."""

    # Whether results remain correct when a source table replaces rows the job has already processed.
    takes_corrections = False

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def settle(self, caught_up: bool) -> None:
        """Emit non-retractable output. Called at the end of a run, and after each batch if a trigger interval is set."""

    def start(
        self, stream: DataFrame | TableStream, intake: Intake = DEFAULT_INTAKE
    ) -> StreamingQuery:
        """Start the query in the background. The stream may come from any replayable source."""
        is_table_stream = isinstance(stream, TableStream)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process(
                    (
                        stream.rows_of(batch_df, self.takes_corrections)
                        if is_table_stream
                        else batch_df
                    ),
                    batch_id,
                )
                if intake.interval:
                    self.settle(caught_up=False)

        writer = (
            (stream.tickets if is_table_stream else stream)
            .writeStream.foreachBatch(process_batch)
            .trigger(**intake.trigger())
        )
        return writer.option("checkpointLocation", f"{self.out_dir}/checkpoint").start()

    def run(
        self, stream: DataFrame | TableStream, intake: Intake = DEFAULT_INTAKE
    ) -> DataFrame:
        """Run until the query terminates and return the result."""
        query = self.start(stream, intake)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        with scratch_scope(self.spark):
            self.settle(caught_up=True)
        return self.result()


class SeenKeyStore:
    """Time-indexed store of the keys a stream has seen, used to deduplicate across batches."""

    def __init__(
        self, spark: SparkSession, path: str, key_schema: str, keys: Sequence[str]
    ):
        self.keys = keys
        self.table = time_indexed_table(spark, path, key_schema)

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows whose key was not recorded by an earlier batch."""
        seen_df = self.table.read(
            batch_id, only=build_matching_keys_filter(df, self.keys)
        )
        return join_null_safe(df, seen_df.select(*self.keys), self.keys, "left_anti")

    def record(self, unseen_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's new keys and return them."""
        return self.table.upsert(unseen_df, batch_id)


def with_time_index(df: DataFrame, time_col: str) -> DataFrame:
    """Add the time index columns. The row's key must determine `time_col`, so each key has one index position."""
    return df.withColumns({"day": utc_date(time_col), "at_us": F.unix_micros(time_col)})


def time_indexed_table(
    spark: SparkSession, path: str, schema: str, **options
) -> KeyedTable:
    """Return a keyed table for rows indexed by `with_time_index`."""
    return KeyedTable(
        spark, path, f"{schema}, {TIME_INDEX_SCHEMA}", **TIME_INDEX_LAYOUT, **options
    )


def build_matching_keys_filter(
    batch_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that semi-joins stored rows to a batch on `keys`, scanning only the batch's time ranges.

    Both sides must have the time index columns.
    """

    def filter_matching_keys(stored_df: DataFrame) -> DataFrame:
        pruned_df = stored_df.filter(
            build_time_range_filter(batch_df, F.col("at_us"), F.col("at_us"))
        )
        return join_null_safe(pruned_df, batch_df.select(*keys), keys, "left_semi")

    return filter_matching_keys


def build_time_range_filter(
    ranges_df: DataFrame, first_us: Column, last_us: Column
) -> Column:
    """Build a predicate covering all time-indexed rows in the given ranges, for partition pruning and data skipping.

    The ranges are merged into a few that exclude the widest gaps, so a late row from yesterday does not force a scan
    of everything in between. Collects one row to the driver per ten-minute bucket in which a range starts.
    """
    buckets = (
        ranges_df.groupBy(F.floor(first_us / (10 * MINUTE * MICROS_PER_SECOND)))
        .agg(F.min(first_us), F.max(last_us))
        .collect()
    )
    if not buckets:
        return F.lit(False)
    _, starts, ends = zip(*sorted(buckets))
    running_max_ends = list(accumulate(ends, max))
    gap_indices = sorted(
        range(1, len(starts)), key=lambda i: running_max_ends[i - 1] - starts[i]
    )
    split_indices = sorted(gap_indices[: _MAX_FILTER_RANGES - 1])
    merged_ranges = [
        (starts[start], running_max_ends[end - 1])
        for start, end in zip([0, *split_indices], [*split_indices, len(starts)])
    ]

    def build_range_predicate(*bounds: int) -> Column:
        date_bounds = [utc_date(F.timestamp_micros(F.lit(bound))) for bound in bounds]
        return F.col("day").between(*date_bounds) & F.col("at_us").between(*bounds)

    return any_of(*[build_range_predicate(*bounds) for bounds in merged_ranges])
