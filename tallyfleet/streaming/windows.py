"""Stateful tumbling-window aggregation of agent counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.agent.fleet import open_agent_queue, enqueue
from tallyfleet.functions.clock import DAY, MINUTE, bucket_start, add_seconds
from tallyfleet.measurements import HOST_KEY
from tallyfleet.operators import counters
from tallyfleet.operators.keyed import summed
from tallyfleet.session import run_concurrently
from tallyfleet.sources.stores import datagram_quarantine
from tallyfleet.sources.tables import COMPACTION_FAN_IN, AppendTable
from tallyfleet.streaming.stateful import (
    StatefulJob,
    is_in_future,
    with_guarded_watermark,
)

# Large enough to tolerate a host set to the wrong time zone.
MAX_AHEAD_SECONDS = DAY

_COUNTER_KEYS = ("agent_id", *HOST_KEY, "counter_key")
_WINDOW_SCHEMA = "agent_id BIGINT, node_ip STRING, node_name STRING, counter_key STRING, flush_time TIMESTAMP"


class WindowedFlushes(StatefulJob):
    """Sum each agent's counters per window, emitting once and evicting the state when the watermark passes its end.

    The watermark trails the maximum valid received_at of earlier batches by `lateness_seconds`. Sums are written to
    `flushes`, and as application envelopes to `queue`, which sinks can consume. An increment for a closed window
    changes neither table and is written to `late`.

    An agent whose clock is ahead of the cluster's cannot close any window early. Its own windows stay in state until
    the watermark reaches them; beyond `max_ahead_seconds`, its datagrams are quarantined as "ahead" to keep the state
    bounded. Every datagram is therefore accounted for in one sum, in `late`, in the state or in the quarantine.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        lateness_seconds: int = MINUTE,
        seconds: int = counters.FLUSH_SECONDS,
        max_ahead_seconds: int = MAX_AHEAD_SECONDS,
    ):
        if min(lateness_seconds, max_ahead_seconds) < 0 or seconds < 1:
            raise ValueError(
                "a window lasts at least a second, and the limits on a clock must not be negative"
            )
        super().__init__(spark, out_dir)
        self.lateness_seconds = lateness_seconds
        self.seconds = seconds
        self.max_ahead_seconds = max_ahead_seconds
        self.flushes = AppendTable(
            spark,
            f"{out_dir}/flushes",
            f"{_WINDOW_SCHEMA}, total DECIMAL(38, 0), datagram_count BIGINT",
            fan_in=COMPACTION_FAN_IN,
        )
        self.late = AppendTable(
            spark,
            f"{out_dir}/late",
            f"{_WINDOW_SCHEMA}, received_at TIMESTAMP, amount BIGINT",
            fan_in=COMPACTION_FAN_IN,
        )
        self.queue = open_agent_queue(spark, out_dir)
        self.quarantine = datagram_quarantine(spark, f"{out_dir}/quarantine/datagrams")

    def flows(self, stream: DataFrame) -> dict[str, DataFrame]:
        is_ahead = (F.col("status") == "ok") & is_in_future(
            "received_at", self.max_ahead_seconds
        )
        status = F.when(is_ahead, "ahead").otherwise(F.col("status"))
        parsed = counters.parse_datagrams(stream).withColumn("status", status)
        closed_windows = (
            with_guarded_watermark(
                counters.filter_accepted(parsed).fillna("", HOST_KEY),
                "received_at",
                self.lateness_seconds,
            )
            .groupBy(*_COUNTER_KEYS, F.window("received_at", f"{self.seconds} seconds"))
            .agg(counters.exact_amount_sum(), F.count("*").alias("datagram_count"))
            .withColumn("flush_time", F.col("window.end"))
        )
        return {"closed": closed_windows.drop("window"), "heard": parsed}

    def store(self, batch_id: int, closed: DataFrame, heard: DataFrame) -> None:
        flush_time = add_seconds(
            bucket_start("received_at", self.seconds), self.seconds
        )
        late_datagrams = counters.filter_accepted(heard).filter(
            flush_time <= self.watermark(batch_id)
        )
        run_concurrently(
            self.spark,
            lambda: self.flushes.append(closed, batch_id),
            lambda: enqueue(
                self.queue,
                counters.build_application_envelopes(closed, ["agent_id"]),
                batch_id,
            ),
            lambda: self.late.append(
                late_datagrams.fillna("", HOST_KEY).withColumn(
                    "flush_time", flush_time
                ),
                batch_id,
            ),
            lambda: self.quarantine.append(counters.rejected(heard), batch_id),
        )

    def result(self) -> DataFrame:
        """Return every non-empty closed window with its emitted sum and its `late_count` across all runs."""
        late_counts = self.late.read().selectExpr(
            *_COUNTER_KEYS, "flush_time", "1 AS late_count"
        )
        totals = summed(
            self.flushes.read().unionByName(late_counts, allowMissingColumns=True),
            [*_COUNTER_KEYS, "flush_time"],
        )
        return totals.withColumns(
            {
                name: F.zeroifnull(name)
                for name in ("total", "datagram_count", "late_count")
            }
        )
