"""Detect when nodes go silent and recover, using event-time timeouts driven by fleet-wide heartbeats."""

from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyfleet.functions.clock import MICROS_PER_SECOND, floor_to_multiple
from tallyfleet.operators.health import SILENCE_SECONDS
from tallyfleet.operators.points import filter_heartbeats
from tallyfleet.sources.tables import COMPACTION_FAN_IN, AppendTable
from tallyfleet.streaming.stateful import StatefulJob, is_in_future, microsecond_clock


class SilenceEvents(StatefulJob):
    """Log alternating "silent" and "back" events for each node IP.

    The watermark is the latest heartbeat across the fleet. A node goes silent `silence_seconds` after its last
    heartbeat, and the event is emitted once the watermark passes that time; its next heartbeat emits "back". The state
    per node is one timestamp, one flag and one timeout. Heartbeats may arrive out of order within a batch. A late
    heartbeat still counts, unless it predates an event already emitted for its node.

    A single heartbeat dated far in the future marks the whole fleet as silent. If `max_ahead_seconds` is set,
    heartbeats more than that far ahead of processing time are excluded and quarantined in `ahead`.
    """

    takes_corrections = True

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        silence_seconds: int = SILENCE_SECONDS,
        max_ahead_seconds: int | None = None,
    ):
        if silence_seconds < 1 or (max_ahead_seconds or 0) < 0:
            raise ValueError(
                "the silence limit is at least a second, and the limit on a clock must not be negative"
            )
        super().__init__(spark, out_dir)
        self.limit_us = silence_seconds * MICROS_PER_SECOND
        self.max_ahead_seconds = max_ahead_seconds
        event_schema = "node_ip STRING, event_time TIMESTAMP, event STRING, last_heartbeat TIMESTAMP"
        self.events = AppendTable(
            spark,
            f"{out_dir}/events",
            event_schema,
            fan_in=COMPACTION_FAN_IN,
            followed=True,
        )
        heartbeat_schema = "point_id BIGINT, node_ip STRING, ingest_time TIMESTAMP"
        self.ahead = AppendTable(
            spark,
            f"{out_dir}/quarantine/ahead",
            heartbeat_schema,
            fan_in=COMPACTION_FAN_IN,
        )

    def needed(self, df: DataFrame) -> DataFrame:
        return filter_heartbeats(df)

    def flows(self, stream: DataFrame) -> dict[str, DataFrame]:
        heartbeats = filter_heartbeats(stream)
        side_outputs = {}
        ingest_us = F.unix_micros("ingest_time")
        if self.max_ahead_seconds is not None:
            is_ahead = is_in_future("ingest_time", self.max_ahead_seconds)
            side_outputs["ahead"] = heartbeats.where(is_ahead).select(
                "point_id", "node_ip", "ingest_time"
            )
            heartbeats = heartbeats.where(~is_ahead)
        cell_bounds = (
            heartbeats.select(
                "node_ip",
                floor_to_multiple(ingest_us, self.limit_us).alias("cell"),
                ingest_us.alias("at_us"),
            )
            .dropna()
            .mapInArrow(
                _aggregate_cell_bounds,
                "node_ip STRING, cell BIGINT, first_us BIGINT, last_us BIGINT",
            )
            .withColumn("clock", microsecond_clock(F.col("last_us")))
            .withWatermark("clock", "0 seconds")
        )
        # Null out the event time after it has advanced the watermark, so that Spark does not drop late heartbeats.
        null_event_time = (
            F.lit(None)
            .cast("timestamp")
            .alias("clock", metadata=cell_bounds.schema["clock"].metadata)
        )
        events = (
            cell_bounds.select(*cell_bounds.drop("clock").columns, null_event_time)
            .groupBy("node_ip")
            .applyInPandasWithState(
                partial(_update_silence_state, self.limit_us),
                "node_ip STRING, event_us BIGINT, event STRING, last_us BIGINT",
                "last_us BIGINT, is_silent BOOLEAN",
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        timestamp_columns = {
            "event_time": F.timestamp_micros("event_us"),
            "last_heartbeat": F.timestamp_micros("last_us"),
        }
        return {"events": events.withColumns(timestamp_columns), **side_outputs}

    def store(
        self, batch_id: int, events: DataFrame, ahead: DataFrame | None = None
    ) -> None:
        self.events.append(events, batch_id)
        if ahead is not None:
            self.ahead.append(ahead, batch_id)

    def result(self) -> DataFrame:
        return self.events.read()


def _aggregate_cell_bounds(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to the first and last heartbeat per node IP and time bucket (`cell`).

    No gap within a bucket can exceed the silence limit, so only its bounds are shuffled, however many hosts share an IP.
    """
    for batch in batches:
        bounds = (
            pa.table(batch)
            .group_by(["node_ip", "cell"])
            .aggregate([("at_us", "min"), ("at_us", "max")])
        )
        yield from bounds.rename_columns(
            {"at_us_min": "first_us", "at_us_max": "last_us"}
        ).to_batches()


def _update_silence_state(
    limit_us: int, key: tuple[str], parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one node's state from new heartbeat bounds or a timeout, and yield any resulting events."""
    bounds_by_cell: dict[int, tuple[int, int]] = {}
    for pdf in () if state.hasTimedOut else parts:
        for cell, first_us, last_us in zip(
            *(pdf[name].tolist() for name in ("cell", "first_us", "last_us"))
        ):
            bounds = bounds_by_cell.get(cell, (first_us, last_us))
            bounds_by_cell[cell] = min(first_us, bounds[0]), max(last_us, bounds[1])

    events, sorted_bounds = [], sorted(bounds_by_cell.values())
    latest_us, is_silent = state.get if state.exists else (sorted_bounds[0][0], False)
    for first_us, last_us in sorted_bounds:
        for heartbeat_us in (first_us, last_us):
            if heartbeat_us > latest_us + limit_us:
                events += (
                    [] if is_silent else [(latest_us + limit_us, "silent", latest_us)]
                )
                events.append((heartbeat_us, "back", latest_us))
                is_silent = False
            if not is_silent:
                latest_us = max(latest_us, heartbeat_us)
    if not is_silent and state.getCurrentWatermarkMs() > latest_us + limit_us:
        events.append((latest_us + limit_us, "silent", latest_us))
        is_silent = True

    state.update((latest_us, is_silent))
    if not is_silent:
        state.setTimeoutTimestamp(latest_us + limit_us)
    if events:
        yield pd.DataFrame(
            [(*key, *event) for event in events],
            columns=["node_ip", "event_us", "event", "last_us"],
        )
