"""Outputs that consume a shared queue as independent streaming queries."""

import logging
from collections.abc import Collection, Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfleet.agent.outputs import (
    BUILT_IN_OUTPUTS,
    RETRY_SECONDS,
    UNREGISTERED,
    DeliveryError,
    Send,
    forward_by_name,
)
from tallyfleet.operators.routing import with_routes
from tallyfleet.sources.inputs import DEFAULT_INTAKE, TableStream, Intake, stream_table
from tallyfleet.sources.lookups import LookupTable
from tallyfleet.sources.stores import envelope_queue
from tallyfleet.sources.tables import COMPACTION_FAN_IN, AppendTable
from tallyfleet.streaming.envelopes import EnvelopeJob
from tallyfleet.streaming.job import TIME_INDEX_COLUMNS, StreamJob

_OUTPUT_KEYS = ("agent_id", "output_name")
_QUEUE_SCHEMA = """
    measurement STRING, record_count INT, replaces BIGINT, queue_batch BIGINT,
    routes ARRAY<STRUCT<output_name STRING, settings MAP<STRING, STRING>>>
"""
_TOTAL_COLUMNS = ("queued_count", "delivered_count", "delivered_records")
_PROGRESS_SCHEMA = """
    agent_id BIGINT, output_name STRING, load_no INT, queued_count BIGINT, delivered_count BIGINT,
    delivered_records BIGINT, backlog_count BIGINT, oldest_waiting TIMESTAMP
"""

_log = logging.getLogger(__name__)


class OutputStream(StreamJob):
    """Queue consumer for one output. The checkpoint tracks its offset and `receipts` holds its delivery statistics."""

    def __init__(
        self, spark: SparkSession, out_dir: str, name: str, outputs: Mapping[str, Send]
    ):
        super().__init__(spark, f"{out_dir}/positions/{name}")
        self.name = name
        self.send = outputs[name]
        self.folder = f"{out_dir}/outputs/{name}"
        self.receipts = _delivery_stats_table(spark, f"{self.out_dir}/receipts")
        name_col = F.col("output_name")
        self._is_own = (
            F.when(name_col.isin(*outputs), name_col).otherwise(UNREGISTERED) == name
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Under the fair scheduler, a separate pool limits an output with a large backlog to its share of the executors.
        self.spark.sparkContext.setLocalProperty(
            "spark.scheduler.pool", f"output-{self.name}"
        )
        deliveries_df = _explode_routes(batch_df).filter(self._is_own)
        self.send(deliveries_df, self.folder, batch_id)
        self.receipts.append(_aggregate_deliveries(deliveries_df), batch_id)

    def result(self) -> DataFrame:
        # Exclude outputs registered after their deliveries were forwarded, since they now consume the queue themselves.
        return self.receipts.read().filter(self._is_own)


class IndependentOutputs(EnvelopeJob):
    """Enqueues each envelope once with its agent's routes, and lets each output consume the queue independently.

    Outputs never block ingestion or each other. A slow, paused or failing output lags and later resumes from its own
    checkpoint; the queue drops nothing. An additional fallback output forwards deliveries to unregistered names.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        configs_df: DataFrame,
        outputs: Mapping[str, Send] = BUILT_IN_OUTPUTS,
    ):
        super().__init__(spark, out_dir)
        self.configs = LookupTable(
            configs_df.select("agent_id", "active_outputs"), "agent_id"
        )
        self.queue = envelope_queue(
            spark, f"{out_dir}/queue", _QUEUE_SCHEMA, followed=True
        )
        self.queued = _delivery_stats_table(spark, f"{out_dir}/queued")
        self.reports = AppendTable(
            spark, f"{out_dir}/progress", _PROGRESS_SCHEMA, fan_in=COMPACTION_FAN_IN
        )
        senders = {**outputs, UNREGISTERED: forward_by_name}
        self.outputs = {
            name: OutputStream(spark, out_dir, name, senders) for name in senders
        }
        self.running: dict[str, StreamingQuery] = {}

    def store(self, parsed_df: DataFrame, batch_id: int) -> None:
        routed_df = with_routes(
            parsed_df.drop("version", "records", *TIME_INDEX_COLUMNS),
            self.configs.near(parsed_df),
        )
        deliverable_df = routed_df.filter("size(routes) > 0").withColumn(
            "queue_batch", F.lit(batch_id)
        )
        queued_df = self.queue.append(deliverable_df, batch_id)
        self.queued.append(_aggregate_deliveries(_explode_routes(queued_df)), batch_id)

    def resume(self, name: str, intake: Intake = DEFAULT_INTAKE) -> StreamingQuery:
        """Resume an output from its checkpoint in the background, unless it is already running."""
        if name not in self.running or not self.running[name].isActive:
            self.running[name] = self.outputs[name].start(
                stream_table(self.queue, Intake(interval=intake.interval)), intake
            )
        return self.running[name]

    def pause(self, name: str) -> None:
        """Stop an output. Any in-flight batch is replayed when it resumes."""
        if query := self.running.pop(name, None):
            query.stop()

    def run(
        self,
        stream: DataFrame | TableStream,
        intake: Intake = DEFAULT_INTAKE,
        paused: Collection[str] = (),
    ) -> DataFrame:
        """Ingest one load, let all outputs not in `paused` catch up, and return the progress of all loads.

        If an output fails, the others finish and progress is saved before the error is raised. With a trigger interval,
        all queries keep running and failed outputs are restarted after a delay.
        """
        if unknown_names := set(paused) - set(self.outputs):
            raise ValueError(
                f"there is no output named {', '.join(sorted(unknown_names))}"
            )
        enabled_names, errors = [
            name for name in self.outputs if name not in paused
        ], {}
        ingest_query = self.start(stream, intake)
        try:
            while intake.interval and ingest_query.isActive:
                for name in enabled_names:
                    self.resume(name, intake)
                ingest_query.awaitTermination(RETRY_SECONDS)
                enabled_names = list(self.running)
            ingest_query.awaitTermination()
            for name, query in {
                name: self.resume(name) for name in enabled_names if not intake.interval
            }.items():
                try:
                    query.awaitTermination()
                except StreamingQueryException as error:
                    _log.warning("output %s has failed and falls behind", name)
                    errors[name] = error
        finally:
            ingest_query.stop()
            for name in list(self.running):
                self.pause(name)
        load_no = max(self.reports.last_batch(), 0) + 1
        self.reports.append(
            self.progress().withColumn("load_no", F.lit(load_no)), load_no
        )
        for name, error in errors.items():
            raise DeliveryError(
                f"output {name} failed; its deliveries wait in {self.queue.path}"
            ) from error
        return self.result()

    def progress(self) -> DataFrame:
        """Compute cumulative queued and delivered counts and the backlog per agent and output from delivery statistics."""
        stats_df = self.queued.read().withColumn("written", F.lit(False))
        for output in self.outputs.values():
            stats_df = stats_df.unionByName(
                output.result().withColumn("written", F.lit(True))
            )
        is_written = F.col("written")
        batch_stats_df = stats_df.groupBy(*_OUTPUT_KEYS, "queue_batch").agg(
            *[F.max(name).alias(name) for name in ("written", "deliveries", "oldest")],
            F.sum(F.when(is_written, F.col("deliveries"))).alias("delivered_count"),
            F.sum(F.when(is_written, F.col("records"))).alias("delivered_records"),
        )
        return batch_stats_df.groupBy(*_OUTPUT_KEYS).agg(
            F.sum("deliveries").alias("queued_count"),
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("delivered_count", "delivered_records")
            ],
            F.sum(F.when(is_written, 0).otherwise(F.col("deliveries"))).alias(
                "backlog_count"
            ),
            F.min(F.when(~is_written, F.col("oldest"))).alias("oldest_waiting"),
        )

    def result(self) -> DataFrame:
        """Return each load's queued and delivered counts and its ending backlog, per agent and output."""
        load_window = Window.partitionBy(*_OUTPUT_KEYS).orderBy("load_no")
        deltas = {
            name: F.col(name) - F.lag(name, default=0).over(load_window)
            for name in _TOTAL_COLUMNS
        }
        # Backfill zero counts for the loads before an (agent, output) pair's first report.
        load_numbers = F.sequence(
            F.lag("load_no", default=0).over(load_window) + 1, "load_no"
        )
        is_reported_load = F.col("load") == F.col("load_no")
        return (
            self.reports.read()
            .withColumns({**deltas, "loads": load_numbers})
            .withColumn("load", F.explode("loads"))
            .select(
                *_OUTPUT_KEYS,
                F.col("load").alias("load_no"),
                *[
                    F.when(is_reported_load, F.col(name)).otherwise(0).alias(name)
                    for name in (*_TOTAL_COLUMNS, "backlog_count")
                ],
                F.when(is_reported_load, F.col("oldest_waiting")).alias(
                    "oldest_waiting"
                ),
            )
        )


def _explode_routes(queued_df: DataFrame) -> DataFrame:
    return queued_df.select("*", F.inline("routes")).drop("routes")


def _aggregate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.groupBy(*_OUTPUT_KEYS, "queue_batch").agg(
        F.count("*").alias("deliveries"),
        F.sum("record_count").alias("records"),
        F.min("published_at").alias("oldest"),
    )


def _delivery_stats_table(spark: SparkSession, path: str) -> AppendTable:
    stats_schema = "deliveries BIGINT, records BIGINT, oldest TIMESTAMP"
    return AppendTable(
        spark,
        path,
        f"agent_id BIGINT, output_name STRING, queue_batch BIGINT, {stats_schema}",
        fan_in=COMPACTION_FAN_IN,
    )
