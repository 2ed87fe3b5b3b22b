"""Streaming jobs that track host health. A late point can merge, split or retract nearby sessions and alarms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.functions.clock import add_seconds
from tallyfleet.measurements import HOST_KEY
from tallyfleet.operators import health
from tallyfleet.sources.tables import RetractableTable
from tallyfleet.streaming.job import (
    TIME_INDEX_COLUMNS,
    SeenKeyStore,
    StreamJob,
    build_time_range_filter,
    with_time_index,
    time_indexed_table,
)

_HOST_SCHEMA = "node_ip STRING, node_name STRING"


class UptimeSessions(StreamJob):
    """Groups each host's heartbeats into uptime sessions, merging new heartbeats with nearby stored sessions."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.beats = SeenKeyStore(
            spark,
            f"{out_dir}/heartbeats",
            f"{_HOST_SCHEMA}, sample_time TIMESTAMP",
            [*HOST_KEY, "sample_time"],
        )
        self.sessions = RetractableTable(
            spark,
            f"{out_dir}/sessions",
            f"{_HOST_SCHEMA}, session_start TIMESTAMP, session_end TIMESTAMP, heartbeat_count BIGINT",
            keys=[*HOST_KEY, "session_start"],
            end="session_end",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        heartbeats_df = with_time_index(
            health.get_heartbeat_times(batch_df), "sample_time"
        )
        new_heartbeats_df = self.beats.record(
            self.beats.unseen(heartbeats_df, batch_id), batch_id
        )
        ranges_df = _get_affected_ranges(new_heartbeats_df, health.SILENCE_SECONDS)
        overlapping_df = _read_overlapping_rows(
            self.sessions, batch_id, ranges_df, "session_start"
        )
        self.sessions.revise(
            health.sessions(new_heartbeats_df, overlapping_df),
            batch_id,
            replaced=overlapping_df,
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


class CpuAlarms(StreamJob):
    """Tracks CPU saturation alarms per host, recomputing them from the stored samples around each batch's samples."""

    # Maximum time that a run too short to be a stored alarm can extend from a sample that joins it.
    _REACH_SECONDS = (health.ALARM_SAMPLES - 1) * health.ALARM_GAP_SECONDS

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.samples = time_indexed_table(
            spark,
            f"{out_dir}/idle_samples",
            f"{_HOST_SCHEMA}, sample_time TIMESTAMP, point_id BIGINT, point_value DOUBLE",
            merge=self._last_writes,
        )
        self.alarms = RetractableTable(
            spark,
            f"{out_dir}/alarms",
            f"""
            {_HOST_SCHEMA}, started_at TIMESTAMP, raised_at TIMESTAMP, last_hot_at TIMESTAMP,
            point_count BIGINT, min_idle DOUBLE
            """,
            keys=[*HOST_KEY, "started_at"],
            end="last_hot_at",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_samples_df = self.samples.upsert(
            self._last_writes(
                with_time_index(health.idle_samples(batch_df), "sample_time")
            ),
            batch_id,
        )
        ranges_df = _get_affected_ranges(new_samples_df, self._REACH_SECONDS)
        overlapping_df = _read_overlapping_rows(
            self.alarms, batch_id, ranges_df, "started_at"
        )
        expanded_ranges_df = (
            ranges_df.union(
                overlapping_df.select(*HOST_KEY, "started_at", "last_hot_at")
            )
            .groupBy(*HOST_KEY)
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )

        def filter_to_ranges(stored_df: DataFrame) -> DataFrame:
            time_filter = build_time_range_filter(
                expanded_ranges_df, F.unix_micros("first"), F.unix_micros("last")
            )
            joined_df = stored_df.filter(time_filter).join(
                expanded_ranges_df, list(HOST_KEY)
            )
            return joined_df.filter("sample_time BETWEEN first AND last").select(
                stored_df.columns
            )

        samples_df = self._last_writes(
            new_samples_df.unionByName(
                self.samples.read(batch_id, only=filter_to_ranges)
            )
        )
        self.alarms.revise(
            health.cpu_alarms(samples_df), batch_id, replaced=overlapping_df
        )

    def result(self) -> DataFrame:
        return self.alarms.read()

    @staticmethod
    def _last_writes(samples_df: DataFrame) -> DataFrame:
        return samples_df.groupBy(*HOST_KEY, "sample_time", *TIME_INDEX_COLUMNS).agg(
            F.max("point_id").alias("point_id"),
            F.max_by("point_value", "point_id").alias("point_value"),
        )


def _get_affected_ranges(samples_df: DataFrame, margin_seconds: int) -> DataFrame:
    """Return the time range (`first` to `last`) that each host's samples can affect."""
    return samples_df.groupBy(*HOST_KEY).agg(
        add_seconds(F.min("sample_time"), -margin_seconds).alias("first"),
        add_seconds(F.max("sample_time"), margin_seconds).alias("last"),
    )


def _read_overlapping_rows(
    table: RetractableTable, batch_id: int, ranges_df: DataFrame, start_col: str
) -> DataFrame:
    """Read the rows committed before this batch that overlap their host's time range."""
    earliest_us = F.lit(ranges_df.agg(F.unix_micros(F.min("first"))).first()[0])
    stored_df = table.ending_from(
        earliest_us,
        batch_id,
        only=lambda df: df.join(ranges_df, list(HOST_KEY), "left_semi"),
    )
    return (
        stored_df.join(ranges_df, list(HOST_KEY))
        .filter(f"{start_col} <= last AND {table.end} >= first")
        .select(stored_df.columns)
    )
