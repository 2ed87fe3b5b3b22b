"""Watermarked counter aggregation that emits each window once and counts dropped late data.

Spark's built-in watermark depends on micro-batch boundaries and does not report which window a dropped row belonged to.
This watermark advances once per minute of arrival time, so the result depends only on the input rows.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.functions.clock import MICROS_PER_SECOND, MINUTE, bucket_start
from tallyfleet.measurements import HOST_KEY
from tallyfleet.operators.counters import (
    aggregate_flush_windows,
    parse_datagrams,
    rejected,
)
from tallyfleet.operators.keyed import summed
from tallyfleet.session import run_concurrently
from tallyfleet.sources.stores import datagram_quarantine
from tallyfleet.sources.tables import COMPACTION_FAN_IN, AppendTable, KeyedTable
from tallyfleet.streaming.job import StreamJob

_WINDOW_KEYS = (*HOST_KEY, "counter_key", "flush_time")
_WINDOW_SCHEMA = (
    "node_ip STRING, node_name STRING, counter_key STRING, flush_time TIMESTAMP"
)
_SUMS_SCHEMA = f"{_WINDOW_SCHEMA}, total DECIMAL(38, 0), datagram_count BIGINT"
_PARTIAL_SUMS_SCHEMA = f"{_SUMS_SCHEMA}, load BIGINT, newest_us BIGINT"


class FinalizedFlushes(StreamJob):
    """Sums counters over ten-second windows, processing input in order as one load per minute of `arrived_at`.

    After each load, windows ending at least `lateness_seconds` before the maximum `received_at` so far are finalized.
    Their sums are appended to `flushes` and never updated; rows for them in later loads are only counted in `late`.
    A running stream buffers the latest minute until the next begins. Rows for an already processed minute form a
    new load.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, lateness_seconds: int = MINUTE
    ):
        if lateness_seconds < 0:
            raise ValueError("the allowed lateness must not be negative")
        super().__init__(spark, out_dir)
        self.lateness_seconds = lateness_seconds
        self.quarantine = datagram_quarantine(
            spark, f"{out_dir}/quarantine/datagrams", "datagram_arrivals"
        )
        self.staged = AppendTable(
            spark,
            f"{out_dir}/staged",
            f"{_PARTIAL_SUMS_SCHEMA}, batch_id BIGINT",
            fan_in=COMPACTION_FAN_IN,
        )
        self.steps = AppendTable(
            spark, f"{out_dir}/steps", "last_batch BIGINT, caught_up BOOLEAN"
        )
        self.open = AppendTable(spark, f"{out_dir}/open_windows", _PARTIAL_SUMS_SCHEMA)
        self.flushes = AppendTable(
            spark, f"{out_dir}/flushes", _SUMS_SCHEMA, fan_in=COMPACTION_FAN_IN
        )
        self.late = KeyedTable(
            spark,
            f"{out_dir}/late",
            f"{_WINDOW_SCHEMA}, late_count BIGINT",
            merge=lambda rows: summed(rows, _WINDOW_KEYS),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_datagrams(batch)
        arrivals = parsed.fillna("", HOST_KEY).withColumn(
            "load", F.unix_seconds(bucket_start("arrived_at", MINUTE))
        )
        partial_sums = aggregate_flush_windows(
            arrivals, [*HOST_KEY, "load"], newest_us=F.unix_micros(F.max("received_at"))
        )
        run_concurrently(
            self.spark,
            lambda: self.staged.append(
                partial_sums.withColumn("batch_id", F.lit(batch_id)), batch_id
            ),
            lambda: self.quarantine.append(rejected(parsed), batch_id),
        )

    def settle(self, caught_up: bool) -> None:
        """Process the staged loads. Each step's end offset is logged first, so a restart replays the same range."""
        target_offset = (self.staged.last_batch(), caught_up)
        step = self.open.last_batch() + 1
        committed_offset = self.steps.read_batches([step - 1]).first() or (-1, True)
        while committed_offset < target_offset:
            log_entry = (
                self.spark.range(1, numPartitions=1)
                .select(*map(F.lit, target_offset))
                .toDF("last_batch", "caught_up")
            )
            planned_offset = self.steps.append(log_entry, step).first()
            self._take_loads(step, committed_offset[0] + 1, *planned_offset)
            step, committed_offset = step + 1, planned_offset

    def result(self) -> DataFrame:
        totals = summed(
            self.flushes.read().unionByName(self.late.read(), allowMissingColumns=True),
            _WINDOW_KEYS,
        )
        return totals.select(
            *_WINDOW_KEYS,
            *[
                F.zeroifnull(name).alias(name)
                for name in totals.drop(*_WINDOW_KEYS).columns
            ],
        )

    def _take_loads(
        self, step: int, first_batch_id: int, last_batch_id: int, caught_up: bool
    ) -> None:
        """Combine staged partial sums with open-window state and write them as finalized, late or still open.

        In the open-window state, `load` is null once that load has been processed.
        """
        staged = (
            self.staged.read()
            .filter(F.col("batch_id").between(first_batch_id, last_batch_id))
            .drop("batch_id")
        )
        partial_sums = self.open.read_batches([step - 1]).unionByName(staged)

        # Only one row per minute of backlog is collected and broadcast. The latest event's window is always
        # still open, so the previous maximum event time can be recovered from the state.
        max_us_by_load = dict(
            partial_sums.groupBy("load").agg(F.max("newest_us")).collect()
        )
        previous_max_us = max_us_by_load.pop(None, -(2**62))
        ready_loads = sorted(max_us_by_load)[: None if caught_up else -1]
        *max_us_before_load, max_event_us = accumulate(
            map(max_us_by_load.get, ready_loads), max, initial=previous_max_us
        )
        high_water_marks = pa.table(
            {
                "load": pa.array(ready_loads, pa.int64()),
                "seen_before": pa.array(max_us_before_load, pa.int64()),
            }
        )
        partial_sums = partial_sums.join(
            F.broadcast(self.spark.createDataFrame(high_water_marks)), "load", "left"
        )

        closes_at_us = (
            F.unix_micros("flush_time") + self.lateness_seconds * MICROS_PER_SECOND
        )
        is_pending = F.isnotnull("load") & F.isnull("seen_before")
        is_late = (closes_at_us <= F.col("seen_before")).eqNullSafe(True)
        is_open = is_pending | (closes_at_us > max_event_us)
        sum_exprs = [F.sum(name).alias(name) for name in ("total", "datagram_count")]
        late_counts = (
            partial_sums.filter(is_late)
            .groupBy(*_WINDOW_KEYS)
            .agg(F.sum("datagram_count").alias("late_count"))
        )
        run_concurrently(
            self.spark,
            lambda: self.flushes.append(
                partial_sums.filter(~is_late & ~is_open)
                .groupBy(*_WINDOW_KEYS)
                .agg(*sum_exprs),
                step,
            ),
            lambda: self.late.upsert(late_counts, step),
        )
        open_windows = partial_sums.filter(is_open).groupBy(
            *_WINDOW_KEYS, F.when(is_pending, F.col("load")).alias("load")
        )
        self.open.append(
            open_windows.agg(*sum_exprs, F.max("newest_us").alias("newest_us")), step
        )
