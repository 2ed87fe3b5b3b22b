"""Streaming jobs that aggregate counter datagrams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.functions.clock import MINUTE, bucket_start
from tallyfleet.measurements import APPLICATION, HOST_KEY
from tallyfleet.operators.counters import (
    build_application_envelopes,
    aggregate_flush_windows,
    parse_datagrams,
    rejected,
)
from tallyfleet.operators.keyed import summed
from tallyfleet.session import run_concurrently
from tallyfleet.sources.stores import datagram_quarantine
from tallyfleet.sources.tables import KeyedTable, RetractableTable
from tallyfleet.streaming.job import (
    TIME_INDEX_COLUMNS,
    TIME_INDEX_LAYOUT,
    TIME_INDEX_SCHEMA,
    StreamJob,
    with_time_index,
    time_indexed_table,
    build_matching_keys_filter,
)

_HOST_SCHEMA = "node_ip STRING, node_name STRING"
_SUMS_SCHEMA = "counter_key STRING, flush_time TIMESTAMP, total DECIMAL(38, 0), datagram_count BIGINT"


class CounterFlush(StreamJob):
    """Sums each node's counters over ten-second windows and maintains one application envelope per node and window.

    A late datagram updates the sum for its event-time window, and that window's envelope is replaced.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.quarantine = datagram_quarantine(spark, f"{out_dir}/quarantine/datagrams")
        self.sums = time_indexed_table(
            spark,
            f"{out_dir}/sums",
            f"{_HOST_SCHEMA}, {_SUMS_SCHEMA}",
            merge=self._merge,
        )
        self.envelopes = RetractableTable(
            spark,
            f"{out_dir}/envelopes",
            f"{_HOST_SCHEMA}, published_at TIMESTAMP, record_count INT, body STRING, {TIME_INDEX_SCHEMA}",
            keys=[*HOST_KEY, "published_at", *TIME_INDEX_COLUMNS],
            **TIME_INDEX_LAYOUT,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_datagrams(batch)
        sums = with_time_index(
            aggregate_flush_windows(parsed.fillna("", HOST_KEY), HOST_KEY), "flush_time"
        )
        batch_sums, _ = run_concurrently(
            self.spark,
            lambda: self.sums.upsert(sums, batch_id),
            lambda: self.quarantine.append(rejected(parsed), batch_id),
        )
        merged_sums = (
            self.sums.read(
                batch_id + 1,
                only=build_matching_keys_filter(batch_sums, [*HOST_KEY, "flush_time"]),
            )
            if batch_id
            else batch_sums
        )
        self.envelopes.revise(
            with_time_index(
                build_application_envelopes(merged_sums, HOST_KEY), "published_at"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.sums.read().drop(*TIME_INDEX_COLUMNS)

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        return summed(
            rows, [*HOST_KEY, "counter_key", "flush_time", *TIME_INDEX_COLUMNS]
        )


class CounterChart(StreamJob):
    """Stores each agent's ten-second sums as points and rolls them up into fleet-wide totals per minute."""

    _POINT = ("agent_id", "instance", "ingest_time")
    _BUCKET = ("instance", "bucket_start")

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.quarantine = datagram_quarantine(spark, f"{out_dir}/quarantine/datagrams")
        self.points = time_indexed_table(
            spark,
            f"{out_dir}/counter_points",
            """
            measurement STRING, agent_id BIGINT, node_ip STRING, node_name STRING, instance STRING,
            ingest_time TIMESTAMP, point_value DECIMAL(38, 0), datagram_count BIGINT
            """,
            merge=self._merge_points,
        )
        self.chart = KeyedTable(
            spark,
            f"{out_dir}/minute_totals",
            "instance STRING, bucket_start TIMESTAMP, total DECIMAL(38, 0), point_count BIGINT, datagram_count BIGINT",
            merge=lambda rows: summed(rows, self._BUCKET),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_datagrams(batch)
        sums = aggregate_flush_windows(
            parsed, ["agent_id", *HOST_KEY]
        ).withColumnsRenamed(
            {
                "counter_key": "instance",
                "flush_time": "ingest_time",
                "total": "point_value",
            }
        )
        batch_points, _ = run_concurrently(
            self.spark,
            lambda: self.points.upsert(
                self._merge_points(with_time_index(sums, "ingest_time")), batch_id
            ),
            lambda: self.quarantine.append(rejected(parsed), batch_id),
        )
        # Late datagrams can update an existing point, which must not be double-counted in point_count.
        existing_points = self.points.read(
            batch_id, only=build_matching_keys_filter(batch_points, self._POINT)
        )
        deltas = batch_points.join(
            existing_points.select(*self._POINT, F.lit(0).alias("is_new")),
            list(self._POINT),
            "left",
        ).select(
            "instance",
            bucket_start("ingest_time", MINUTE).alias("bucket_start"),
            F.col("point_value").alias("total"),
            F.coalesce("is_new", F.lit(1)).alias("point_count"),
            "datagram_count",
        )
        self.chart.upsert(summed(deltas, self._BUCKET), batch_id)

    def result(self) -> DataFrame:
        return self.chart.read()

    def _merge_points(self, rows: DataFrame) -> DataFrame:
        merged = rows.groupBy(*self._POINT, *TIME_INDEX_COLUMNS).agg(
            F.max(F.struct(*HOST_KEY)).alias("host"),
            F.sum("point_value").alias("point_value"),
            F.sum("datagram_count").alias("datagram_count"),
        )
        return merged.select(
            "*", "host.*", F.lit(APPLICATION.name).alias("measurement")
        )
